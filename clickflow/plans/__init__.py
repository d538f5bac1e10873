"""Batch jobs: each reads named tables from a tables folder and returns a DataFrame."""
