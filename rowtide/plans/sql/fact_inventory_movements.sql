SELECT * EXCLUDE (is_deleted, version, ingested_at)
FROM current_stock_movements
WHERE is_deleted = 0
