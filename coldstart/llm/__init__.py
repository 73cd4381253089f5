"""Preparation of text corpora for training language models.

Language filtering, line and document deduplication, quality scoring, secret scanning, token counting, source
mixing and sequence packing, each an operator on DataFrames. ``jobs`` applies them to the tables of a data
folder.
"""
