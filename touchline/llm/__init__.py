"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Other columns, regardless of
name, are either ignored or passed through unchanged. Each operator documents how it handles nulls, empty
texts and duplicate rows. Empty input always produces empty output, and text is never truncated.

Nothing else in the library imports this package.
"""
