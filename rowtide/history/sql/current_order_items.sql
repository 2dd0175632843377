SELECT * FROM cur_order_items
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY version DESC, ingested_at DESC) = 1
