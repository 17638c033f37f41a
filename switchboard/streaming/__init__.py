"""Structured Streaming jobs: the continuously refreshed board and cards, and
live counters kept current as source rows arrive."""
