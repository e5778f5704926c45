"""Readers and writers: Parquet tables, uploaded CSV text and journal text."""
