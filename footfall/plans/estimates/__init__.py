"""Approximate reports with stated error bounds."""
