"""Column expressions for log line fields, keys and timestamps."""
