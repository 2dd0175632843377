SELECT * EXCLUDE (is_deleted, version, ingested_at)
FROM current_refunds
WHERE is_deleted = 0
