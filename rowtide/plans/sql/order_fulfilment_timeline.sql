WITH shipments AS (SELECT * FROM current_shipments WHERE is_deleted = 0)
SELECT *, (epoch_us(last_delivered_at) - epoch_us(created_at)) / 3600e6 AS hours_to_deliver
FROM (
    SELECT order_id, order_status, full_name AS customer_name, o.created_at, cancelled_at,
        (SELECT count(*) FROM fact_payments WHERE order_id = o.order_id) AS payment_attempts,
        (SELECT count(*) FROM shipments WHERE order_id = o.order_id) AS shipment_count,
        (SELECT min(paid_at) FROM fact_payments WHERE order_id = o.order_id) AS first_paid_at,
        (SELECT min(shipped_at) FROM shipments WHERE order_id = o.order_id) AS first_shipped_at,
        (SELECT max(delivered_at) FROM shipments WHERE order_id = o.order_id) AS last_delivered_at,
        (SELECT min(refunded_at) FROM fact_refunds WHERE order_id = o.order_id) AS first_refunded_at
    FROM fact_orders o
    LEFT JOIN current_customers c
        ON c.customer_id = o.customer_id AND c.is_deleted = 0 AND c.deleted_at IS NULL
)
