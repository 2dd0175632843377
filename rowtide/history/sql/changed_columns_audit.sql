SELECT kafka_topic, kafka_partition, kafka_offset, field_name, source_table, primary_key, version,
    earlier.text AS old_value, later.text AS new_value
FROM (SELECT * FROM image_fields WHERE side = 'before') earlier
FULL JOIN (SELECT * FROM image_fields WHERE side = 'after') later USING (message_id, field_name)
JOIN classified_messages USING (message_id)
WHERE op = 'u'
    AND outcome IN ('processed', 'failed_apply')
    AND len(json_keys(envelope, '$.before')) > 0
    AND (earlier.text IS DISTINCT FROM later.text OR earlier.is_string != later.is_string)
