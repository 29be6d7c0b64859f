"""Batch jobs that combine operators and publish the results as tables."""
