WITH hours AS (
    SELECT DISTINCT kafka_topic, kafka_partition,
        date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start
    FROM change_messages
)
SELECT hour_start + INTERVAL 1 HOUR AS captured_at,
    'warehouse-writer' AS consumer_group,
    kafka_topic, kafka_partition,
    coalesce(1 + max(kafka_offset) FILTER (arrived_at < hour_start), min(kafka_offset))
        AS current_offset,
    1 + max(kafka_offset) FILTER (epoch(arrived_at) < epoch(hour_start) + 3600) AS high_watermark,
    high_watermark - current_offset AS offset_lag
FROM hours
JOIN change_messages USING (kafka_topic, kafka_partition)
GROUP BY kafka_topic, kafka_partition, hour_start
