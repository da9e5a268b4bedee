"""Structured Streaming jobs over broker messages and landed files."""
