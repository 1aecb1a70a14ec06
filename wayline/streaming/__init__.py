"""Structured Streaming entry points that keep stored tables up to date."""
