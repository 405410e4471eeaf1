"""Writers: Parquet tables, JSON-lines archives, CSV files and stream records."""
