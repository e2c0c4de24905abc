"""Readers and writers: raw Parquet extracts, CSV exports and JDBC warehouses."""
