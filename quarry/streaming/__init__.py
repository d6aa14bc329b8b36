"""Structured Streaming jobs over watched folders."""
