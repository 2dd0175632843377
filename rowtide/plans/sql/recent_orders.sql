SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, order_id) AS list_position,
    order_id, order_status, order_total, currency, created_at, updated_at
FROM fact_orders
QUALIFY list_position <= 20
