"""Operators that prepare text corpora for training language models.

They take a table of *documents* and read only ``doc_id`` and ``text``, so additional columns may
have any name. Invalid UTF-8 bytes are decoded as the Unicode replacement character. Nothing else
in the library depends on this package.
"""
