"""Streaming jobs that process all available data in the stored logs and then stop."""
