"""Readers and writers for Parquet tables, CSV files and the shared working directory."""
