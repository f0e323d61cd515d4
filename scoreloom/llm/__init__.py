"""Prepare a text corpus for language model training: filtering, deduplication, tokenisation, packing and archiving.

Document operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of name.
Null text is treated as an empty string, and texts are always processed in full.
"""
