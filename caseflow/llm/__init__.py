"""Operators that turn a corpus of documents into training data for language models.

A corpus is any DataFrame with an integer ``doc_id`` column and a ``text`` column. Every operator follows these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns never cause conflicts, regardless of their names. Operators that return documents pass them through
  unchanged, unless they add a column of the same name. Operators that return reports drop them.

Each operator documents how it handles null and duplicate IDs.
"""
