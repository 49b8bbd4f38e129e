"""Incremental versions of the daily jobs, implemented as Structured Streaming queries."""
