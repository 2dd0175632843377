WITH dated AS (
    SELECT * FROM distinct_changes WHERE source_table IN ('orders', 'payments') AND source_ts_ms > 0
), placed AS (
    SELECT order_id, min(source_ts_ms) AS placed_ms, placed_ms + 1800000 AS deadline_ms
    FROM dated
    WHERE source_table = 'orders' AND op = 'c'
    GROUP BY order_id
)
SELECT o.order_id,
    epoch_ms(placed_ms) AT TIME ZONE 'UTC' AS placed_at,
    epoch_ms(min(p.source_ts_ms)) AT TIME ZONE 'UTC' AS paid_at,
    CASE
        WHEN count(p.source_ts_ms) > 0 THEN 'paid'
        WHEN deadline_ms < (SELECT max(source_ts_ms) FROM dated) THEN 'timed_out'
        ELSE 'waiting'
    END AS outcome
FROM placed o
LEFT JOIN dated p ON p.order_id = o.order_id AND p.payment_status = 'SUCCESS' AND p.op != 'd'
    AND p.source_ts_ms BETWEEN placed_ms AND deadline_ms
GROUP BY o.order_id, placed_ms, deadline_ms
