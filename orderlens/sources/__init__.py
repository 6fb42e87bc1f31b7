"""Readers and writers: raw tables, CSV exports and the Parquet warehouse."""
