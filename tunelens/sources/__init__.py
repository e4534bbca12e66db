"""Readers and writers: parquet tables, headerless delimited text, CSV and text lines."""
