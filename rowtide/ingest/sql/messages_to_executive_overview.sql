WITH live AS (SELECT * FROM merged_rows WHERE is_deleted = 0)
SELECT 'before' AS stage, * FROM mart_executive_overview
UNION ALL
SELECT 'after',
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
LEFT JOIN live o ON o.source_table = 'orders' AND o.order_id = r.order_id
