SELECT kafka_topic, kafka_partition, kafka_offset, source_table, primary_key, version,
    lag(version) OVER in_order AS previous_version,
    CASE
        WHEN previous_version IS NULL THEN 'no_predecessor'
        WHEN lag(op) OVER in_order = 'd' THEN 'after_delete'
        WHEN lag(later.fields) OVER in_order IS DISTINCT FROM earlier.fields THEN 'image_mismatch'
    END AS problem
FROM classified_messages c
LEFT JOIN comparable_images earlier
    ON earlier.message_id = c.message_id AND earlier.side = 'before'
LEFT JOIN comparable_images later ON later.message_id = c.message_id AND later.side = 'after'
WHERE outcome = 'processed'
WINDOW in_order AS (
    PARTITION BY source_table, primary_key
    ORDER BY version, kafka_offset, kafka_partition, kafka_topic
)
QUALIFY problem IS NOT NULL AND op IN ('u', 'd') AND len(json_keys(envelope, '$.before')) > 0
