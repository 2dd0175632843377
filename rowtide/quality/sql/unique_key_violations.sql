SELECT rule_name, primary_key,
    count(*) OVER same AS group_size, min(primary_key) OVER same AS first_key
FROM all_current
JOIN (VALUES
    ('customers', 'customer_email'), ('products', 'seller_sku'), ('inventory', 'inventory_product')
) AS rules(source_table, rule_name) USING (source_table)
WHERE is_deleted = 0
WINDOW same AS (
    PARTITION BY rule_name, email, seller_id, sku, if(source_table = 'inventory', product_id, NULL)
)
QUALIFY group_size > 1
