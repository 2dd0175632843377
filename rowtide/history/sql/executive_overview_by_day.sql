WITH dated AS (
    SELECT *, CAST(epoch_ms(source_ms) AS DATE) AS source_date
    FROM all_history
    WHERE source_table IN ('orders', 'payments', 'refunds', 'sellers')
), live AS (
    SELECT * FROM (SELECT DISTINCT source_date AS as_of_date FROM dated)
    JOIN dated ON source_date <= as_of_date
    QUALIFY is_deleted = 0
        AND version = max(version) OVER (PARTITION BY as_of_date, source_table, primary_key)
)
SELECT r.as_of_date,
    count(*) FILTER (r.source_table = 'orders') AS total_orders,
    count(*) FILTER (r.order_status = 'CANCELLED') AS cancelled_orders,
    count(*) FILTER (r.payment_status = 'SUCCESS') AS successful_payments,
    coalesce(
        sum(r.amount) FILTER (r.payment_status = 'SUCCESS' AND o.order_status != 'CANCELLED'), 0
    ) AS gmv,
    coalesce(sum(r.refund_amount) FILTER (r.refund_status = 'COMPLETED'), 0) AS refund_amount,
    count(*) FILTER (r.source_table = 'sellers' AND r.status = 'ACTIVE' AND r.deleted_at IS NULL)
        AS active_sellers
FROM live r
LEFT JOIN live o
    ON o.source_table = 'orders' AND o.order_id = r.order_id AND o.as_of_date = r.as_of_date
GROUP BY ALL
