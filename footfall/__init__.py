"""Session analytics and ad-click statistics for an online shop, on Apache Spark."""

__version__ = "0.1.0"
