SELECT source_table, primary_key, op, source_ts_ms,
    count(*) AS publications,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM classified_messages
LEFT JOIN (SELECT * FROM comparable_images WHERE side = 'before') earlier USING (message_id)
LEFT JOIN (SELECT * FROM comparable_images WHERE side = 'after') later USING (message_id)
WHERE outcome = 'processed'
GROUP BY source_table, primary_key, op, source_ts_ms, earlier.fields, later.fields
HAVING publications > 1
