-- The extract is taken to be of 2025-03-19 00:00 UTC.
WITH stored AS (
    SELECT order_id, customer_id, seller_id, order_status, order_total, currency,
        created_at, updated_at, cancelled_at, deleted_at, is_deleted, version
    FROM merged_rows
    WHERE source_table = 'orders'
), live AS (
    SELECT * EXCLUDE (is_deleted, version) FROM stored WHERE is_deleted = 0
), differing AS (
    SELECT *, 0 AS is_deleted FROM (SELECT * FROM source_orders EXCEPT SELECT * FROM live)
    UNION ALL
    SELECT *, 1 FROM live ANTI JOIN source_orders USING (order_id)
)
SELECT d.order_id,
    CASE
        WHEN d.is_deleted = 1 THEN 'delete'
        WHEN s.version IS NULL THEN 'insert'
        WHEN s.is_deleted = 0 THEN 'update'
        ELSE 'revive'
    END AS action,
    d.* EXCLUDE (order_id), 174234240000000000 AS version, s.version AS replaced_version
FROM differing d
LEFT JOIN stored s ON s.order_id = d.order_id
WHERE s.version IS NULL OR s.version < 174234240000000000
