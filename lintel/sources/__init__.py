"""Input schema definitions, and readers and writers for Parquet, CSV and Excel workbooks."""
