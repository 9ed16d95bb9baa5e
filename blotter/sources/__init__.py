"""Reading the report tables and writing results: Parquet, CSV and stored tables."""
