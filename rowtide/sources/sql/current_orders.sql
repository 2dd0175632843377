SELECT * FROM cur_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC, ingested_at DESC) = 1
