SELECT * FROM (
    SELECT order_id,
        CASE
            WHEN w.order_id IS NULL THEN 'only_in_source'
            WHEN s.order_id IS NULL THEN 'only_in_warehouse'
            ELSE 'changed'
        END AS difference,
        CASE WHEN difference = 'changed' THEN concat_ws(',',
            if(s.cancelled_at IS DISTINCT FROM w.cancelled_at, 'cancelled_at', NULL),
            if(s.created_at IS DISTINCT FROM w.created_at, 'created_at', NULL),
            if(s.currency IS DISTINCT FROM w.currency, 'currency', NULL),
            if(s.customer_id IS DISTINCT FROM w.customer_id, 'customer_id', NULL),
            if(s.deleted_at IS DISTINCT FROM w.deleted_at, 'deleted_at', NULL),
            if(s.order_status IS DISTINCT FROM w.order_status, 'order_status', NULL),
            if(s.order_total IS DISTINCT FROM w.order_total, 'order_total', NULL),
            if(s.seller_id IS DISTINCT FROM w.seller_id, 'seller_id', NULL),
            if(s.updated_at IS DISTINCT FROM w.updated_at, 'updated_at', NULL)
        ) END AS changed_columns,
        s.order_total AS source_total,
        w.order_total AS warehouse_total
    FROM source_orders s
    FULL JOIN (SELECT * FROM current_orders WHERE is_deleted = 0) w USING (order_id)
)
WHERE changed_columns IS DISTINCT FROM ''
