"""CDC pipeline monitoring: volume, freshness, lag, data loss and skew."""
