SELECT check_name, r.source_table, r.primary_key, r.version, r.is_deleted,
    CAST(coalesce(r.order_total, r.quantity_on_hand, r.quantity_delta, r.amount) AS DECIMAL(12, 2))
        AS checked_value,
    r.order_id
FROM all_current r
LEFT JOIN current_orders o USING (order_id)
JOIN critical_checks ON CASE check_name
    WHEN 'orders_non_negative_total' THEN r.order_total < 0
    WHEN 'inventory_non_negative' THEN r.quantity_on_hand < 0
    WHEN 'successful_payment_has_paid_at' THEN r.payment_status = 'SUCCESS' AND r.paid_at IS NULL
    WHEN 'stock_movement_non_zero' THEN r.quantity_delta = 0
    ELSE r.payment_status = 'SUCCESS' AND o.order_status = 'CANCELLED'
END
