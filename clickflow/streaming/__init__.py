"""Structured Streaming jobs over a landing folder of log files."""
