"""Historical analysis: change audits, state durations and point-in-time queries."""
