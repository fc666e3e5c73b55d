"""Structured Streaming: the CSV landing and the running report tables."""
