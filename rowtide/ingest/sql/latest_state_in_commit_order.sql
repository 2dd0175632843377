SELECT source_table, primary_key, op, is_deleted, version, kafka_partition, kafka_offset,
    count(*) OVER (PARTITION BY source_table, primary_key) AS change_count
FROM distinct_changes
QUALIFY row_number() OVER (
    PARTITION BY source_table, primary_key
    ORDER BY source_ts_ms DESC, kafka_offset DESC, kafka_partition DESC, kafka_topic DESC
) = 1
