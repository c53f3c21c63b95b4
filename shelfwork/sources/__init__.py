"""Readers and writers for Parquet tables, tab-separated files, feeds and SQL databases."""
