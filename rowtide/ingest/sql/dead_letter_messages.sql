SELECT kafka_topic, kafka_partition, kafka_offset, outcome, fault AS reason,
    message_key, message_value, arrived_at, deliveries,
    CASE fault
        WHEN 'bad_json' THEN 'The envelope is not a JSON object'
        WHEN 'no_key' THEN coalesce('The image lacks ' || key_column, 'No table ' || source_table)
        WHEN 'null_key' THEN key_column || ' is null'
        ELSE 'Unfit value in ' || (
            SELECT string_agg(field_name, ', ' ORDER BY field_name)
            FROM unfit_fields u
            WHERE u.message_id = c.message_id
        )
    END AS error_detail
FROM classified_messages c
WHERE outcome IN ('failed_parse', 'failed_apply')
