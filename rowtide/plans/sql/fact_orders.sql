SELECT * EXCLUDE (deleted_at, is_deleted, version, ingested_at)
FROM current_orders
WHERE is_deleted = 0 AND deleted_at IS NULL
