"""Readers: Parquet tables, the JSON-lines view archive, stream envelopes,
legacy CSV records, the item catalog and JDBC tables."""
