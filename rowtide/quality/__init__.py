"""Data quality checks, constraint validation and reconciliation for the warehouse."""
