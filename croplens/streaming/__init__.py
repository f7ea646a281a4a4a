"""Structured Streaming jobs over archive lines that arrive as new files."""
