"""Data quality checks and cleanup for the raw logs."""
