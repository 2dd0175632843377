WITH live AS (SELECT * FROM all_current WHERE is_deleted = 0),
entries AS (
    SELECT o.seller_id, r.order_status,
        if(r.payment_status = 'SUCCESS' AND o.order_status != 'CANCELLED', r.amount, 0) AS paid,
        if(r.refund_status = 'COMPLETED', r.refund_amount, 0) AS refunded
    FROM live o
    JOIN live r USING (order_id)
    WHERE o.source_table = 'orders'
)
SELECT seller_id, seller_name,
    count(*) FILTER (e.order_status != 'CANCELLED') AS total_orders,
    count(*) FILTER (e.order_status = 'CANCELLED') AS cancelled_orders,
    coalesce(sum(paid), 0) AS gross_revenue,
    coalesce(sum(refunded), 0) AS refund_amount,
    coalesce(sum(paid), 0) - coalesce(sum(refunded), 0) AS net_revenue
FROM live
LEFT JOIN entries e USING (seller_id)
WHERE source_table = 'sellers'
GROUP BY ALL
