"""Reading tables (Parquet, CSV) and writing, appending and publishing stored tables."""
