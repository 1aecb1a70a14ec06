"""Batch job entry points. Each takes a SparkSession and a data directory, writes its tables and returns its result."""
