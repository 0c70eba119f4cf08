"""End-to-end jobs that ingest landed data, build the warehouse and apply corrections."""
