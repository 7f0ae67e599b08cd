"""Operators for preparing language-model training data.

Each module holds one operator, which takes and returns DataFrames, and the
queries that apply it to the ``documents`` or ``embeddings`` table.
"""
