"""Corpus preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise, null text is treated
as empty, each row is a separate document even if its `doc_id` is null or duplicated, extra columns never cause name
collisions, texts are never truncated, and empty input produces empty output.
"""
