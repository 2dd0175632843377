WITH checked AS (
    SELECT * FROM all_versions
    WHERE source_table IN ('orders', 'inventory', 'payments', 'stock_movements')
), midnights AS (
    SELECT DISTINCT
        (CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY) AT TIME ZONE 'UTC'
            AS checked_at
    FROM checked
), states AS (
    SELECT * FROM midnights
    JOIN checked ON ingested_at < checked_at
    QUALIFY row_number() OVER (
        PARTITION BY checked_at, source_table, primary_key ORDER BY version DESC, ingested_at DESC
    ) = 1
), counts AS (
    SELECT r.checked_at,
        count(*) FILTER (r.order_total < 0) AS orders_non_negative_total,
        count(*) FILTER (r.quantity_on_hand < 0) AS inventory_non_negative,
        count(*) FILTER (r.payment_status = 'SUCCESS' AND r.paid_at IS NULL)
            AS successful_payment_has_paid_at,
        count(*) FILTER (r.quantity_delta = 0) AS stock_movement_non_zero,
        count(*) FILTER (r.payment_status = 'SUCCESS' AND o.order_status = 'CANCELLED')
            AS cancelled_orders_excluded_from_revenue
    FROM states r
    LEFT JOIN states o
        ON o.source_table = 'orders' AND o.order_id = r.order_id AND o.checked_at = r.checked_at
    GROUP BY ALL
)
SELECT checked_at, check_name, check_level, severity,
    if(failed_count = 0, 'PASS', 'FAIL') AS status, failed_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_at)) INTO NAME check_name VALUE failed_count)
JOIN critical_checks USING (check_name)
