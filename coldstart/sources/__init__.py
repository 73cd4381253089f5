"""Readers and writers: the raw text tables, their parsers, and the output sinks."""
