SELECT row_number() OVER (ORDER BY logged_at DESC, kafka_topic, kafka_partition, kafka_offset DESC)
        AS list_position,
    logged_at, level, component, event_type, source_table, message
FROM processor_log
QUALIFY list_position <= 100
