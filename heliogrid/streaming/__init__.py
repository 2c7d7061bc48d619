"""Structured Streaming jobs: incremental loads and continuously updated city tables."""
