"""Structured Streaming jobs over arriving review-line files."""
