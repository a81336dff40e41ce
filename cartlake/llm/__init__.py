"""Operators that turn a text corpus into training data for language models.

They take documents as a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library
depends on this package.
"""
