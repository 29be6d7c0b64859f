"""Structured Streaming jobs that keep result tables up to date."""
