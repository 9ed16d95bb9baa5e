"""Structured Streaming jobs over the correction feed and landing extract files."""
