"""Structured Streaming jobs over arriving order versions and landed files."""
