"""The stream processor, and views that are maintained incrementally as messages arrive."""
