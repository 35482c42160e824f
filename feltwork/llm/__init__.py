"""Operators that turn a large text corpus into training data for language models.

Most read a documents table with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented; the rest
read embeddings, web pages or chat turns. Nothing else in the library depends on this package.
"""
