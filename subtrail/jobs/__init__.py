"""Batch jobs that read from storage and publish their results to it."""
