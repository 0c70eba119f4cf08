"""Parquet storage for overwritten tables, merged tables and shared scratch space."""
