"""Operators that prepare large text corpora: deduplication, filtering, mixing, scoring and encoding."""
