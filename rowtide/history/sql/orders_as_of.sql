-- At the job's default moment.
WITH actual AS (
    SELECT * FROM cur_orders
    WHERE version // 100000 <= epoch_ms(TIMESTAMP '2025-02-14 19:30:00')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC, ingested_at DESC) = 1
), known AS (
    SELECT * FROM cur_orders
    WHERE ingested_at <= TIMESTAMPTZ '2025-02-14 19:30:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC, ingested_at DESC) = 1
)
SELECT order_id, actual.seller_id, actual.order_status, actual.order_total, actual.version,
    if(known.is_deleted = 0 AND known.deleted_at IS NULL, known.order_status, NULL) AS known_status,
    known.version IS DISTINCT FROM actual.version AS was_stale
FROM actual
LEFT JOIN known USING (order_id)
WHERE actual.is_deleted = 0 AND actual.deleted_at IS NULL
