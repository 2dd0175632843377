SELECT * EXCLUDE (is_deleted, version, ingested_at)
FROM current_payments
WHERE is_deleted = 0
