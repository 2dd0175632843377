SELECT product_id,
    count(inventory_id) AS inventory_rows,
    CAST(coalesce(sum(quantity_on_hand), 0) AS BIGINT) AS on_hand,
    count(movement_id) AS movement_count,
    CAST(coalesce(sum(quantity_delta), 0) AS BIGINT) AS ledger_quantity,
    on_hand - ledger_quantity AS difference,
    difference = 0 AS in_balance
FROM all_current
WHERE is_deleted = 0 AND source_table IN ('inventory', 'stock_movements')
GROUP BY product_id
