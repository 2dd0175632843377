SELECT kafka_topic, kafka_partition,
    1 + lag(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset)
        AS first_missing,
    kafka_offset - 1 AS last_missing,
    kafka_offset - first_missing AS missing_count,
    arrived_at AS resumed_at
FROM change_messages
QUALIFY missing_count > 0
