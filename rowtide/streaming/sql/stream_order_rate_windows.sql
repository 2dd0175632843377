WITH memberships AS (
    SELECT order_total, (source_ts_ms // 300000 - unnest([0, 1, 2])) * 300000 AS start_ms
    FROM first_inserts
    WHERE source_table = 'orders'
)
SELECT epoch_ms(start_ms) AT TIME ZONE 'UTC' AS window_start,
    epoch_ms(start_ms + 900000) AT TIME ZONE 'UTC' AS window_end,
    count(*) AS order_count,
    coalesce(sum(order_total), 0) AS order_amount
FROM memberships
GROUP BY start_ms
