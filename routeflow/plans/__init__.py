"""Whole jobs: each reads its inputs, runs operators and returns a DataFrame."""
