"""Structured Streaming jobs over incoming Parquet files. Each resumes after a stop without data loss or duplicates."""
