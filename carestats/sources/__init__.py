"""Readers and writers of extracts: parquet tables and delimited text files."""
