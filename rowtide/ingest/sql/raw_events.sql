-- The raw change log without its JSON columns, whose spelling is not fixed.
SELECT m.arrived_at AS ingested_at,
    strftime(m.arrived_at AT TIME ZONE 'UTC', '%Y%m') AS ingest_month,
    source_table, primary_key, op, event_ts_ms, source_ts_ms,
    kafka_topic, kafka_partition, kafka_offset, snapshot, version, is_deleted
FROM change_messages m
JOIN classified_messages USING (kafka_topic, kafka_partition, kafka_offset)
WHERE outcome IN ('processed', 'failed_apply')
