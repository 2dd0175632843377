SELECT i.inventory_id, i.product_id,
    if(p.primary_key IS NULL, '', p.seller_id) AS seller_id,
    if(s.primary_key IS NULL, '', s.seller_name) AS seller_name,
    if(p.primary_key IS NULL, '', p.sku) AS sku,
    if(p.primary_key IS NULL, '', p.product_name) AS product_name,
    if(p.primary_key IS NULL, '', p.category) AS category,
    i.quantity_on_hand, i.reserved_quantity, i.low_stock_threshold,
    i.quantity_on_hand <= i.low_stock_threshold AS is_low_stock,
    i.quantity_on_hand = 0 AS is_out_of_stock,
    i.updated_at
FROM merged_rows i
LEFT JOIN merged_rows p ON p.source_table = 'products' AND p.primary_key = i.product_id
LEFT JOIN merged_rows s ON s.source_table = 'sellers' AND s.primary_key = p.seller_id
WHERE i.source_table = 'inventory' AND i.is_deleted = 0
    AND coalesce(p.is_deleted, 0) = 0 AND p.deleted_at IS NULL
