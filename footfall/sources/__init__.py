"""Data sources: warehouse tables, analysis tasks and live or replayed feeds."""
