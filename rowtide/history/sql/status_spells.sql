-- The first row of each run of one status. A physical delete is a status of its own.
WITH states AS (
    SELECT *, if(is_deleted != 0, '(deleted)',
        coalesce(order_status, payment_status, shipment_status, refund_status)) AS state
    FROM all_history
    WHERE source_table IN ('orders', 'payments', 'shipments', 'refunds')
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY source_table, primary_key ORDER BY version)
)
SELECT *,
    lag(state) OVER in_order AS previous_state,
    source_ms - lag(source_ms) OVER in_order AS ms_in_previous,
    lead(source_ms) OVER in_order AS end_ms
FROM starts
WINDOW in_order AS (PARTITION BY source_table, primary_key ORDER BY version)
