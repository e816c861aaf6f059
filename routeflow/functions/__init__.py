"""Column expressions for route-file lines."""
