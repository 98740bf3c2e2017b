"""Structured Streaming over arriving raw snapshot files."""
