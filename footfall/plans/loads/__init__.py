"""Batch loads that update published tables."""
