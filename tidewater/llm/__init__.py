"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``embeddings`` and ``labels``.
"""
