"""Structured Streaming jobs over newly landed payload files."""
