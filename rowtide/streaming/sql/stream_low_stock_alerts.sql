SELECT kafka_topic, kafka_partition, kafka_offset, inventory_id, product_id, version,
    CASE
        WHEN op = 'd' THEN 'ok'
        WHEN quantity_on_hand = 0 THEN 'out'
        WHEN quantity_on_hand <= low_stock_threshold THEN 'low'
        ELSE 'ok'
    END AS stock_level,
    quantity_on_hand, low_stock_threshold
FROM distinct_changes
WHERE source_table = 'inventory'
QUALIFY stock_level != 'ok' AND stock_level != lag(stock_level, 1, 'ok') OVER (
    PARTITION BY inventory_id ORDER BY version, kafka_offset, kafka_partition, kafka_topic
)
