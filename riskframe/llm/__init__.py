"""Operators that prepare text and embeddings for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the standard
``documents`` and ``embeddings`` tables.
"""
