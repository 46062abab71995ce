"""Operators that turn a web crawl into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator treats null text as empty
and returns an empty result for empty input. A column added by an operator overwrites any input
column with the same name; other input columns never affect the operator, regardless of their names.
"""
