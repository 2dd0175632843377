SELECT *, count(*) OVER (PARTITION BY source_table, primary_key) AS change_count
FROM distinct_changes
QUALIFY row_number() OVER (
    PARTITION BY source_table, primary_key
    ORDER BY version DESC, kafka_offset DESC, kafka_partition DESC, kafka_topic DESC
) = 1
