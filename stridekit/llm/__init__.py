"""Corpus preparation for training language models.

Each module holds one operator on a DataFrame of documents, vectors or pages, and the query
that applies it to a data folder. Nothing else in the library depends on this subpackage.
"""
