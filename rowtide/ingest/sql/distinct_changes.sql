-- Each processed message once, with typed values in its own table's columns.
WITH known_fields AS (
    SELECT message_id, json_group_object(field_name, text) AS image
    FROM envelopes
    JOIN image_fields USING (message_id)
    JOIN source_columns USING (source_table)
    WHERE is_applied AND field_name = column_name
    GROUP BY message_id
)
SELECT source_table, primary_key,
    image ->> 'customer_id' AS customer_id,
    image ->> 'email' AS email,
    image ->> 'full_name' AS full_name,
    image ->> 'status' AS status,
    TRY_CAST(image ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
    TRY_CAST(image ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at,
    TRY_CAST(image ->> 'deleted_at' AS TIMESTAMPTZ) AS deleted_at,
    image ->> 'seller_id' AS seller_id,
    image ->> 'seller_name' AS seller_name,
    image ->> 'product_id' AS product_id,
    image ->> 'sku' AS sku,
    image ->> 'product_name' AS product_name,
    image ->> 'category' AS category,
    TRY_CAST(image ->> 'price' AS DECIMAL(12, 2)) AS price,
    image ->> 'inventory_id' AS inventory_id,
    TRY_CAST(image ->> 'quantity_on_hand' AS INTEGER) AS quantity_on_hand,
    TRY_CAST(image ->> 'reserved_quantity' AS INTEGER) AS reserved_quantity,
    TRY_CAST(image ->> 'low_stock_threshold' AS INTEGER) AS low_stock_threshold,
    image ->> 'order_id' AS order_id,
    image ->> 'order_status' AS order_status,
    TRY_CAST(image ->> 'order_total' AS DECIMAL(12, 2)) AS order_total,
    image ->> 'currency' AS currency,
    TRY_CAST(image ->> 'cancelled_at' AS TIMESTAMPTZ) AS cancelled_at,
    image ->> 'order_item_id' AS order_item_id,
    TRY_CAST(image ->> 'quantity' AS INTEGER) AS quantity,
    TRY_CAST(image ->> 'unit_price' AS DECIMAL(12, 2)) AS unit_price,
    TRY_CAST(image ->> 'line_total' AS DECIMAL(12, 2)) AS line_total,
    image ->> 'movement_id' AS movement_id,
    image ->> 'movement_type' AS movement_type,
    TRY_CAST(image ->> 'quantity_delta' AS INTEGER) AS quantity_delta,
    image ->> 'reason' AS reason,
    image ->> 'payment_id' AS payment_id,
    image ->> 'payment_status' AS payment_status,
    image ->> 'payment_method' AS payment_method,
    TRY_CAST(image ->> 'amount' AS DECIMAL(12, 2)) AS amount,
    TRY_CAST(image ->> 'paid_at' AS TIMESTAMPTZ) AS paid_at,
    TRY_CAST(image ->> 'failed_at' AS TIMESTAMPTZ) AS failed_at,
    image ->> 'shipment_id' AS shipment_id,
    image ->> 'shipment_status' AS shipment_status,
    image ->> 'carrier' AS carrier,
    image ->> 'tracking_number' AS tracking_number,
    TRY_CAST(image ->> 'shipped_at' AS TIMESTAMPTZ) AS shipped_at,
    TRY_CAST(image ->> 'delivered_at' AS TIMESTAMPTZ) AS delivered_at,
    image ->> 'refund_id' AS refund_id,
    image ->> 'refund_status' AS refund_status,
    TRY_CAST(image ->> 'refund_amount' AS DECIMAL(12, 2)) AS refund_amount,
    TRY_CAST(image ->> 'refunded_at' AS TIMESTAMPTZ) AS refunded_at,
    is_deleted, version, arrived_at AS ingested_at,
    message_id, op, source_ts_ms, kafka_topic, kafka_partition, kafka_offset
FROM (SELECT * EXCLUDE (image) FROM classified_messages WHERE outcome = 'processed')
JOIN known_fields USING (message_id)
