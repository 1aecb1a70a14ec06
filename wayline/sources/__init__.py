"""Readers and writers for input tables, interchange formats and stored results."""
