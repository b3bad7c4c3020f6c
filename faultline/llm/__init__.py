"""Operators that turn a large text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns, plus ``source`` and ``lang`` where documented.
Null text is always treated as empty, and duplicate rows are treated as separate documents.
"""
