"""Readers and writers: text lines, CSV, JSON, Parquet tables and versioned job outputs."""
