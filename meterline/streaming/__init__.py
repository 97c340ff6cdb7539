"""Structured Streaming jobs for the live trip feed and incoming CSV files."""
