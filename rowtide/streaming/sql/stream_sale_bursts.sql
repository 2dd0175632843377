WITH sales AS (
    SELECT *,
        source_ts_ms - lag(source_ts_ms) OVER (PARTITION BY product_id ORDER BY source_ts_ms)
            AS pause_ms
    FROM first_inserts
    WHERE movement_type = 'SALE' AND product_id IS NOT NULL
), runs AS (
    SELECT *,
        count(*) FILTER (pause_ms >= 600000) OVER (PARTITION BY product_id ORDER BY source_ts_ms)
            AS run
    FROM sales
)
SELECT product_id,
    epoch_ms(min(source_ts_ms)) AT TIME ZONE 'UTC' AS started_at,
    epoch_ms(max(source_ts_ms)) AT TIME ZONE 'UTC' AS ended_at,
    count(*) AS sale_count,
    CAST(-coalesce(sum(quantity_delta), 0) AS BIGINT) AS units_sold
FROM runs
GROUP BY product_id, run
HAVING sale_count >= 2
