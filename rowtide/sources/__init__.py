"""Readers with explicit schemas for change messages, version tables and source extracts."""
