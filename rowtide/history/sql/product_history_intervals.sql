WITH starts AS (
    SELECT * FROM (
        SELECT *, (gone, seller_id, sku, product_name, category, price, status) AS state
        FROM all_history
        WHERE source_table = 'products'
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY version)
)
SELECT product_id, version, seller_id, sku, product_name, category, price, status,
    source_time AS valid_from,
    lead(source_time) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
QUALIFY NOT gone
