"""Structured Streaming jobs over arriving raw trip records."""
