"""Book of business reports. Each takes a ``Book`` backed by either a loaded warehouse or the raw extracts."""
