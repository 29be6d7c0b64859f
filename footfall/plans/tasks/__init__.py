"""Reports on the audiences of the stored analysis tasks."""
