"""Structured Streaming jobs that keep facts current as source rows arrive."""
