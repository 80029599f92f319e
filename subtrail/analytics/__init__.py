"""Exact, read-only analytics over the log, the history and previously generated reports."""
