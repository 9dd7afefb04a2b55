"""Readers and writers for Parquet tables, text files, CSV results and per-batch tables."""
