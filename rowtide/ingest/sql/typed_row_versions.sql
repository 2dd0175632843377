SELECT c.* EXCLUDE (message_id, op, source_ts_ms, kafka_topic, kafka_partition, kafka_offset)
FROM distinct_changes c
JOIN change_messages USING (kafka_topic, kafka_partition, kafka_offset)
