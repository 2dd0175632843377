"""Batch jobs that ingest CDC messages into warehouse tables."""
