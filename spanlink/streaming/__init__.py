"""Structured Streaming jobs over a growing folder of corpus-line files."""
