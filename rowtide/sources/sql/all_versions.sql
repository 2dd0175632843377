SELECT 'customers' AS source_table, customer_id AS primary_key, * FROM cur_customers
UNION ALL BY NAME
SELECT 'sellers' AS source_table, seller_id AS primary_key, * FROM cur_sellers
UNION ALL BY NAME
SELECT 'products' AS source_table, product_id AS primary_key, * FROM cur_products
UNION ALL BY NAME
SELECT 'inventory' AS source_table, inventory_id AS primary_key, * FROM cur_inventory
UNION ALL BY NAME
SELECT 'orders' AS source_table, order_id AS primary_key, * FROM cur_orders
UNION ALL BY NAME
SELECT 'order_items' AS source_table, order_item_id AS primary_key, * FROM cur_order_items
UNION ALL BY NAME
SELECT 'stock_movements' AS source_table, movement_id AS primary_key, * FROM cur_stock_movements
UNION ALL BY NAME
SELECT 'payments' AS source_table, payment_id AS primary_key, * FROM cur_payments
UNION ALL BY NAME
SELECT 'shipments' AS source_table, shipment_id AS primary_key, * FROM cur_shipments
UNION ALL BY NAME
SELECT 'refunds' AS source_table, refund_id AS primary_key, * FROM cur_refunds
