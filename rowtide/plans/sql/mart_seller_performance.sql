WITH pairings AS (
    SELECT seller_id, seller_name,
        coalesce(order_status = 'CANCELLED', false) AS cancelled,
        if(payment_status = 'SUCCESS' AND NOT cancelled, amount, 0) AS paid,
        if(refund_status = 'COMPLETED', refund_amount, 0) AS refunded
    FROM (SELECT * FROM current_sellers WHERE is_deleted = 0)
    LEFT JOIN (SELECT * FROM current_orders WHERE is_deleted = 0) USING (seller_id)
    LEFT JOIN fact_payments USING (order_id)
    LEFT JOIN fact_refunds USING (order_id)
)
SELECT seller_id, seller_name,
    count(*) FILTER (NOT cancelled) AS total_orders,
    count(*) FILTER (cancelled) AS cancelled_orders,
    sum(paid) AS gross_revenue,
    sum(refunded) AS refund_amount,
    sum(paid - refunded) AS net_revenue
FROM pairings
GROUP BY ALL
