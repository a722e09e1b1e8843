"""Writers for Parquet tables and plain text files."""
