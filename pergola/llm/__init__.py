"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- every input row produces a result, even if its ``doc_id`` is null or duplicated;
- other columns are ignored, so their names and null values have no effect;
- empty input produces an empty result with the same output schema.

Nothing else in the library imports this subpackage.
"""
