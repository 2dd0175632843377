SELECT r.*, c.source_table AS parent_table
FROM (
    UNPIVOT (
        SELECT source_table, primary_key, is_deleted, gone,
            seller_id, customer_id, product_id, order_id, payment_id
        FROM all_current
    )
    ON seller_id, customer_id, product_id, order_id, payment_id
    INTO NAME column_name VALUE parent_key
) r
JOIN source_columns c
    ON c.is_key AND c.column_name = r.column_name AND c.source_table != r.source_table
