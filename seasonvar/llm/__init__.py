"""Operators for preparing text corpora: cleaning, deduplication, search and tokens."""
