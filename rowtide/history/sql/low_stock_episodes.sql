WITH levels AS (
    SELECT *, is_deleted = 0 AND quantity_on_hand <= low_stock_threshold AS is_low
    FROM all_history
    WHERE source_table = 'inventory'
), runs AS (
    SELECT *,
        lead(source_time) OVER (PARTITION BY inventory_id ORDER BY version) AS next_time,
        row_number() OVER (PARTITION BY inventory_id ORDER BY version)
            - row_number() OVER (PARTITION BY inventory_id, is_low ORDER BY version) AS run
    FROM levels
)
SELECT inventory_id,
    min(version) AS start_version,
    arg_min(product_id, version) AS product_id,
    min(source_time) AS started_at,
    last(next_time ORDER BY version) AS ended_at,
    min(quantity_on_hand) AS min_quantity,
    count(*) AS version_count,
    bool_or(quantity_on_hand = 0) AS ran_out
FROM runs
WHERE is_low
GROUP BY inventory_id, run
