SELECT * FROM (VALUES
    ('orders_non_negative_total', 'warehouse', 'CRITICAL',
        'No order has a total below zero.'),
    ('inventory_non_negative', 'warehouse', 'CRITICAL',
        'No stock level is below zero.'),
    ('successful_payment_has_paid_at', 'warehouse', 'CRITICAL',
        'Every successful payment says when it was made.'),
    ('stock_movement_non_zero', 'warehouse', 'CRITICAL',
        'Every stock movement moves at least one unit.'),
    ('cancelled_orders_excluded_from_revenue', 'mart', 'CRITICAL',
        'No cancelled order keeps a successful payment; any that does needs a revenue adjustment.')
) AS checks(check_name, check_level, severity, details)
