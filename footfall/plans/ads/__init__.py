"""Reports on the archived ad feed."""
