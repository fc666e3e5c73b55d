"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text``, ...), vectors or web pages.  ``queries`` applies them to a folder
of tables.  Nothing else in the library imports this subpackage.
"""
