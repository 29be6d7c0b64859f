"""Sinks for idempotent writes to keyed tables in Parquet or a database."""
