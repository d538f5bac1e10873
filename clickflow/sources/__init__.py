"""Readers for the inputs of the jobs."""
