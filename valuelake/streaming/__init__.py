"""Incremental loads built on Structured Streaming."""
