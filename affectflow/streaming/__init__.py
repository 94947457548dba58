"""Structured Streaming jobs over arriving post rows."""
