"""Readers and writers: Parquet tables, delimited text, object stores, JSON reports."""
