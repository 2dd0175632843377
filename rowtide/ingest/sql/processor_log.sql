SELECT m.arrived_at AS logged_at,
    if(outcome = 'processed', 'INFO', 'ERROR') AS level,
    'stream_processor' AS component,
    if(outcome = 'processed', 'cdc_event_processed', 'cdc_event_failed') AS event_type,
    if(outcome = 'processed', c.source_table, string_split(kafka_topic, '.')[-1]) AS source_table,
    CASE
        WHEN outcome = 'processed' THEN op || ' ' || c.source_table || ' ' || primary_key
        WHEN fault = 'no_key' THEN 'Unable to resolve primary key for ' || c.source_table
        ELSE fault
    END AS message,
    kafka_topic, kafka_partition, kafka_offset,
    CAST(json_object('offset', kafka_offset, 'partition', kafka_partition, 'topic', kafka_topic)
        AS VARCHAR) AS context_json
FROM change_messages m
JOIN classified_messages c USING (kafka_topic, kafka_partition, kafka_offset)
WHERE outcome != 'skipped'
