SELECT order_id, customer_id, seller_id, order_status, order_total, currency,
    created_at, updated_at, cancelled_at, deleted_at, is_deleted, version
FROM latest_changes
WHERE source_table = 'orders'
