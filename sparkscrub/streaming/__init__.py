"""Structured Streaming jobs that keep cleaned outputs current as rows arrive."""
