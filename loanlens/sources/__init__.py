"""Readers and writers: Parquet tables, CSV export, JSON requests, model bundle."""
