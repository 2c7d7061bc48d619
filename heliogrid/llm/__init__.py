"""Operators that prepare text corpora: quality, deduplication, scoring, mixing and tokenizing."""
