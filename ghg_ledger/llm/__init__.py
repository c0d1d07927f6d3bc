"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with the columns ``doc_id`` (an integer) and ``text``. Nothing else in the library
depends on this subpackage.
"""
