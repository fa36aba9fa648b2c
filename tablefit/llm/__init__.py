"""Corpus preparation for LLM training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with `doc_id bigint` and `text string`, and read no other
columns unless documented. Operators that return documents pass all other columns through
unchanged, regardless of name. Empty input produces an empty result.
"""
