"""Structured Streaming jobs that incrementally update tables from the feeds.

Corrections arrive weeks late, so no job uses a watermark, and results are independent of arrival
order and batch size. State size is fixed per key; use the RocksDB state store for large feeds.
"""
