"""Prediction and anomaly detection models built on historical warehouse data."""
