"""Structured Streaming jobs that resume after a stop with exactly-once semantics."""
