-- The extract is taken to be of 2025-03-19 00:00 UTC.
SELECT order_id, customer_id, seller_id, order_status, order_total, currency,
    created_at, updated_at, cancelled_at, deleted_at, op, is_deleted, version
FROM (
    SELECT *, 'r' AS op, 0 AS is_deleted, 174234240000000000 AS version FROM source_orders
    UNION ALL BY NAME
    SELECT * FROM latest_changes WHERE source_table = 'orders' AND version >= 174234240000000000
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY message_id NULLS LAST) = 1
