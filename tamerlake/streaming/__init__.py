"""Structured Streaming jobs that keep lake tables current as rows arrive."""
