WITH sold AS (
    SELECT coalesce(product_name, '') AS product_name,
        coalesce(category, '') AS category,
        coalesce(seller_name, '') AS seller_name,
        CAST(sum(quantity) AS BIGINT) AS units_sold,
        sum(line_total) AS ordered_amount
    FROM current_order_items
    LEFT JOIN dim_products USING (product_id)
    LEFT JOIN dim_sellers USING (seller_id)
    WHERE is_deleted = 0
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY units_sold DESC, product_name, category, seller_name)
    AS list_position, *
FROM sold
QUALIFY list_position <= 20
