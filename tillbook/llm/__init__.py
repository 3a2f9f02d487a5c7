"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and token output.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
