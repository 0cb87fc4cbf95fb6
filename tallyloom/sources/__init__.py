"""Readers and writers for Parquet tables, CSV directories, result files and mutable tables."""
