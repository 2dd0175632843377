SELECT *,
    (SELECT count(*) FROM fact_orders) AS current_orders,
    (SELECT count(*) FILTER (is_low_stock) FROM mart_realtime_inventory) AS low_stock_products,
    (SELECT count(*) FILTER (is_out_of_stock) FROM mart_realtime_inventory)
        AS out_of_stock_products,
    coalesce(
        strftime(
            (SELECT max(ingested_at) FROM cur_inventory) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g'
        ),
        'no events'
    ) AS latest_inventory_event
FROM mart_executive_overview
