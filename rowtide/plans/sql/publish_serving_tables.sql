WITH totals(table_name, row_count, total) AS (
    SELECT 'dim_products', count(*), sum(price) FROM dim_products
    UNION ALL
    SELECT 'fact_orders', count(*), sum(order_total) FROM fact_orders
    UNION ALL
    SELECT 'fact_payments', count(*), sum(amount) FROM fact_payments
    UNION ALL
    SELECT 'fact_inventory_movements', count(*), sum(quantity_delta * 1.00)
    FROM fact_inventory_movements
    UNION ALL
    SELECT 'fact_refunds', count(*), sum(refund_amount) FROM fact_refunds
    UNION ALL
    SELECT 'mart_realtime_inventory', count(*), sum(quantity_on_hand * 1.00)
    FROM mart_realtime_inventory
    UNION ALL
    SELECT 'mart_seller_performance', count(*), sum(net_revenue) FROM mart_seller_performance
    UNION ALL
    SELECT 'mart_payment_monitoring', count(*), sum(payment_amount) FROM mart_payment_monitoring
    UNION ALL
    SELECT 'mart_executive_overview', count(*), sum(gmv) FROM mart_executive_overview
)
SELECT table_name, row_count, coalesce(total, 0) AS control_total FROM totals
UNION ALL
SELECT 'dim_sellers', count(*), NULL FROM dim_sellers
