"""Serving layer: warehouse query plans for dimensions, facts, marts and dashboard panels."""
