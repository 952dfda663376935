"""Operators that prepare text for training language models: scoring, cleaning, deduplication and mixing."""
