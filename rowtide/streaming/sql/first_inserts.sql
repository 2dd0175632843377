SELECT * FROM distinct_changes
WHERE op = 'c' AND source_ts_ms > 0
QUALIFY row_number() OVER (
    PARTITION BY source_table, primary_key
    ORDER BY version, kafka_offset, kafka_partition, kafka_topic
) = 1
