WITH both_sides AS (
    SELECT true AS in_source, order_total, deleted_at FROM source_orders
    UNION ALL
    SELECT false, order_total, deleted_at FROM current_orders WHERE is_deleted = 0
)
SELECT scope,
    count(*) FILTER (in_source) AS source_count,
    count(*) FILTER (NOT in_source) AS warehouse_count,
    coalesce(sum(order_total) FILTER (in_source), 0) AS source_total,
    coalesce(sum(order_total) FILTER (NOT in_source), 0) AS warehouse_total,
    source_count - warehouse_count AS count_difference,
    source_total - warehouse_total AS total_difference,
    count_difference = 0 AND total_difference = 0 AS in_sync
FROM (VALUES ('all'), ('not_soft_deleted')) AS scopes(scope)
LEFT JOIN both_sides ON scope = 'all' OR deleted_at IS NULL
GROUP BY scope
