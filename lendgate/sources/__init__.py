"""Readers and writers for Parquet folders, delimited files and databases."""
