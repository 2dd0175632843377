SELECT row_number() OVER (ORDER BY net_revenue DESC, seller_id) AS list_position, *
FROM mart_seller_performance
