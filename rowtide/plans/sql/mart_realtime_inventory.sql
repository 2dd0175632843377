SELECT inventory_id, i.product_id,
    coalesce(p.seller_id, '') AS seller_id,
    coalesce(seller_name, '') AS seller_name,
    coalesce(sku, '') AS sku,
    coalesce(product_name, '') AS product_name,
    coalesce(category, '') AS category,
    quantity_on_hand, reserved_quantity, low_stock_threshold,
    quantity_on_hand <= low_stock_threshold AS is_low_stock,
    quantity_on_hand = 0 AS is_out_of_stock,
    i.updated_at, i.ingested_at
FROM current_inventory i
LEFT JOIN current_products p USING (product_id)
LEFT JOIN current_sellers s ON s.seller_id = coalesce(p.seller_id, '')
WHERE i.is_deleted = 0 AND coalesce(p.is_deleted, 0) = 0 AND p.deleted_at IS NULL
