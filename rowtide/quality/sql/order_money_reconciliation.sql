SELECT order_id, o.order_status, o.order_total,
    coalesce(sum(line_total), 0) AS items_total,
    coalesce(sum(amount) FILTER (payment_status IN ('SUCCESS', 'REFUNDED')), 0) AS collected_amount,
    coalesce(sum(refund_amount) FILTER (refund_status = 'COMPLETED'), 0) AS refunded_amount,
    items_total != o.order_total AS items_mismatch,
    collected_amount NOT IN (0, o.order_total) AS payment_mismatch,
    refunded_amount > collected_amount AS over_refunded
FROM fact_orders o
JOIN all_current USING (order_id)
WHERE is_deleted = 0
GROUP BY order_id, o.order_status, o.order_total
