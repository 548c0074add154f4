"""Structured Streaming jobs over arriving files and audit rows."""
