"""Readers and writers: parquet tables, the warehouse catalog, JDBC, CSV."""
