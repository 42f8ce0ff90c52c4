"""Structured Streaming jobs over basket lines arriving as Parquet files."""
