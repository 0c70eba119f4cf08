"""The star schema, the season reports built on it, and curated tables for analytics."""
