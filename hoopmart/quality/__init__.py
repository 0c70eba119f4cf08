"""Data quality checks, audits of feeds and dropped box-score lines, and column profiling."""
