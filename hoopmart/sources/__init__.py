"""Readers for source data: Parquet tables, JSON responses, HTML pages, JSON and CSV files."""
