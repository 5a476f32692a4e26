"""Operators that prepare text for training language models.

They filter URLs, extract page text, label languages, find exact and near copies
of texts, lines and vectors, choose documents by quality, mix sources and pack
token sequences.  ``queries`` applies them to a folder of tables.
"""
