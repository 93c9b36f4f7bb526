"""Readers and writers: Parquet tables, CSV and JSON-lines folders, topic logs."""
