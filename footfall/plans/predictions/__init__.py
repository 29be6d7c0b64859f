"""Machine learning model outputs."""
