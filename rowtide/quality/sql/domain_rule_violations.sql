WITH allowed(source_table, column_name, allowed_values) AS (VALUES
    ('customers', 'status', ['ACTIVE', 'INACTIVE']),
    ('sellers', 'status', ['ACTIVE', 'SUSPENDED', 'INACTIVE']),
    ('products', 'status', ['ACTIVE', 'INACTIVE', 'OUT_OF_STOCK']),
    ('orders', 'order_status', ['CREATED', 'PAID', 'PACKED', 'SHIPPED', 'DELIVERED', 'CANCELLED']),
    ('stock_movements', 'movement_type',
        ['SALE', 'RESTOCK', 'ADJUSTMENT', 'CANCELLATION', 'REFUND']),
    ('payments', 'payment_status', ['PENDING', 'SUCCESS', 'FAILED', 'REFUNDED']),
    ('payments', 'payment_method', ['CARD', 'BANK_TRANSFER', 'WALLET', 'COD']),
    ('shipments', 'shipment_status', ['PENDING', 'SHIPPED', 'DELIVERED', 'RETURNED']),
    ('refunds', 'refund_status', ['REQUESTED', 'APPROVED', 'REJECTED', 'COMPLETED'])
), rules AS (
    SELECT *, CASE
        WHEN allowed_values IS NOT NULL THEN 'allowed_values'
        WHEN column_name = 'quantity' THEN 'positive'
        WHEN column_name = 'quantity_delta' THEN 'non_zero'
        WHEN data_type = 'INTEGER' OR data_type LIKE 'DECIMAL%' THEN 'non_negative'
        WHEN column_name = 'currency' THEN 'three_characters'
        WHEN column_name IN ('created_at', 'updated_at') THEN 'not_null'
    END AS rule_name
    FROM source_columns
    LEFT JOIN allowed USING (source_table, column_name)
), cells AS (
    SELECT *, fields ->> column_name AS cell
    FROM rules
    LEFT JOIN (SELECT source_table, to_json(r) AS fields FROM all_current r WHERE is_deleted = 0)
        USING (source_table)
    WHERE rule_name IS NOT NULL
)
SELECT source_table, column_name, rule_name,
    count(fields) AS checked_count,
    count(fields) FILTER (CASE rule_name
        WHEN 'allowed_values' THEN NOT list_contains(allowed_values, cell)
        WHEN 'non_negative' THEN CAST(cell AS DOUBLE) < 0
        WHEN 'positive' THEN CAST(cell AS DOUBLE) <= 0
        WHEN 'non_zero' THEN CAST(cell AS DOUBLE) = 0
        WHEN 'three_characters' THEN length(cell) != 3
        ELSE cell IS NULL
    END) AS failed_count,
    if(failed_count = 0, 'PASS', 'FAIL') AS status
FROM cells
GROUP BY source_table, column_name, rule_name
