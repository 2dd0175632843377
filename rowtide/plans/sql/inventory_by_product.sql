SELECT
    row_number() OVER (ORDER BY is_low_stock DESC, quantity_on_hand, inventory_id) AS list_position,
    inventory_id, seller_name, sku, product_name, category,
    quantity_on_hand, low_stock_threshold, is_low_stock
FROM mart_realtime_inventory
