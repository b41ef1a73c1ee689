"""Structured Streaming versions of action counting and request ranking."""
