WITH RECURSIVE steps AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_id ORDER BY created_at NULLS LAST, movement_id) AS n
    FROM fact_inventory_movements
), balances(product_id, n, ledger_balance, floored_balance, oversold_units) AS (
    SELECT DISTINCT product_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM steps
    UNION ALL
    SELECT s.product_id, s.n,
        ledger_balance + quantity_delta,
        greatest(floored_balance + quantity_delta, 0),
        greatest(-(floored_balance + quantity_delta), 0)
    FROM balances b
    JOIN steps s ON s.product_id = b.product_id AND s.n = b.n + 1
)
SELECT movement_id, product_id, created_at, quantity_delta,
    ledger_balance, floored_balance, oversold_units
FROM steps
JOIN balances USING (product_id, n)
