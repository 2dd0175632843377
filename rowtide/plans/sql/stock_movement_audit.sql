SELECT row_number() OVER (ORDER BY m.created_at DESC NULLS LAST, movement_id) AS list_position,
    movement_id, m.created_at, coalesce(product_name, '') AS product_name,
    movement_type, quantity_delta, reason, order_id
FROM fact_inventory_movements m
LEFT JOIN dim_products USING (product_id)
QUALIFY list_position <= 50
