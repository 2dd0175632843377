SELECT order_id, row_number() OVER in_order AS step, source_table, primary_key, op, source_ts_ms,
    coalesce(order_status, payment_status, shipment_status, refund_status, movement_type) AS status,
    source_ts_ms - lag(source_ts_ms) OVER in_order AS ms_since_previous
FROM distinct_changes
WHERE order_id IS NOT NULL
WINDOW in_order AS (
    PARTITION BY order_id
    ORDER BY source_ts_ms, source_table, kafka_offset, kafka_partition, kafka_topic
)
