"""Preparing text corpora for training language models.

Each module holds one operation over a table of documents (``doc_id``, ``text``,
``lang``, ``source``), vectors or conversations.
"""
