"""Sinks for job output and intermediate data."""
