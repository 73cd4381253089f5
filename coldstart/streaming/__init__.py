"""Streaming jobs: the ratings log and new feature lines processed as they arrive."""
