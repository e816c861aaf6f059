"""Continuous ingest of route files as they arrive in a folder."""
