SELECT source_table, primary_key, source_ts_ms,
    served.kafka_offset AS served_offset,
    served.op AS served_op,
    max(other.kafka_offset) AS true_offset,
    arg_max(other.op, other.kafka_offset) AS true_op,
    true_op = 'd' AND served_op != 'd' AS resurrected
FROM latest_changes served
JOIN distinct_changes other
    USING (source_table, primary_key, source_ts_ms, kafka_topic, kafka_partition)
WHERE other.kafka_offset > served.kafka_offset
GROUP BY source_table, primary_key, source_ts_ms, served_offset, served_op
