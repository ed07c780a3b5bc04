"""Incremental versions of the review jobs on Structured Streaming."""
