"""Spark jobs for tab-separated subscriber logs: count reports, versioned history and analytics."""

__version__ = "0.1.0"
