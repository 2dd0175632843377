WITH stocked AS (
    SELECT *, (
        SELECT CAST(coalesce(sum(greatest(quantity_on_hand - reserved_quantity, 0)), 0) AS BIGINT)
        FROM current_inventory i
        WHERE i.product_id = p.product_id AND i.is_deleted = 0
    ) AS available_quantity
    FROM current_products p
), judged AS (
    SELECT *, CASE
        WHEN is_deleted != 0 OR deleted_at IS NOT NULL THEN 'product_deleted'
        WHEN status != 'ACTIVE' THEN 'product_status'
        WHEN seller_id NOT IN (SELECT seller_id FROM dim_sellers WHERE status = 'ACTIVE')
            THEN 'seller'
        WHEN available_quantity = 0 THEN 'no_stock'
    END AS blocked_by
    FROM stocked
)
SELECT product_id, seller_id, sku, available_quantity, blocked_by IS NULL AS sellable, blocked_by
FROM judged
