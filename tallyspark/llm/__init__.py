"""Preparation of text corpora for training: cleaning, de-duplication, tokens, shards, packing.

Each module holds one operator (``DataFrame -> DataFrame``); ``jobs`` applies them to
the ``documents``, ``pages`` and ``embeddings`` tables.
"""
