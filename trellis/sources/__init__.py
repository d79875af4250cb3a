"""Readers and writers: parquet tables, raw text exports and keyed-text files."""
