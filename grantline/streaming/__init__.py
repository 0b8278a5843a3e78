"""Incremental versions of the cleaning and totals jobs (Structured Streaming)."""
