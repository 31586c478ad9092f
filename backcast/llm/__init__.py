"""Operators that prepare text corpora for training language models.

They work on a table of documents (``doc_id``, ``text``, ...), on web pages
or on embedding vectors. Nothing outside this subpackage imports it.
"""
