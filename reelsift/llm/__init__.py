"""Operators that turn a corpus of documents into training data for language models.

They filter, deduplicate, decontaminate, tokenize and pack any table with the columns ``doc_id`` and ``text``.
Nothing else in the library depends on this package.
"""
