"""Event sources and sinks: CSV directories, Parquet tables and databases."""
