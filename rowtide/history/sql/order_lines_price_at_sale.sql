SELECT order_item_id, order_id, i.product_id, quantity, unit_price,
    if(p.is_deleted = 0, price, NULL) AS list_price,
    if(p.is_deleted = 0, p.category, NULL) AS category,
    if(p.is_deleted = 0, p.version, NULL) AS product_version,
    CAST(list_price - unit_price AS DECIMAL(38, 2)) * quantity AS discount_amount
FROM current_order_items i
LEFT JOIN cur_products p
    ON p.product_id = i.product_id AND p.version // 100000 * 1000 <= epoch_us(i.created_at)
WHERE i.is_deleted = 0
QUALIFY row_number() OVER (
    PARTITION BY order_item_id ORDER BY p.version DESC, p.ingested_at DESC
) = 1
