SELECT source_table, primary_key, op, is_deleted, version, kafka_partition, kafka_offset,
    change_count
FROM latest_changes
