"""Readers and writers for log text, count reports, the history table and intermediate data."""
