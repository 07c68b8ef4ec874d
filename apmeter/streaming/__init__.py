"""Structured Streaming jobs over arriving traffic records."""
