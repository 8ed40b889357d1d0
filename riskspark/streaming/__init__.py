"""Structured Streaming jobs over arriving scoring requests."""
