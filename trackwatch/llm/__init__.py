"""Prepare text corpora for language model training: extraction, filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and always process the full text.
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. A null ``doc_id`` is preserved and sorts last.
- Duplicate rows each produce their own output row, and empty input produces empty output.
- Other columns are never read. Added columns overwrite existing columns of the same name.
- Task memory scales with the longest text, not the number of texts.
"""
