"""Text corpus preparation for language model training: deduplication, filtering, scoring and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Both are nullable, and
duplicate ids and rows are allowed. Other columns may have any name. Reporting operators return one row per
input row, with only their own output columns; operators that filter or rewrite documents preserve the input
columns. Empty input produces an empty result.
"""
