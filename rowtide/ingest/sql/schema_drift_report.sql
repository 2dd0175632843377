WITH sent AS (
    SELECT message_id, field_name FROM image_fields WHERE is_applied
), expected AS (
    SELECT message_id, column_name FROM envelopes JOIN source_columns USING (source_table)
), findings AS (
    SELECT *, 'extra' AS drift FROM (FROM sent EXCEPT FROM expected)
    UNION ALL
    SELECT *, 'missing' FROM (FROM expected EXCEPT FROM sent)
    UNION ALL
    SELECT *, 'unfit' FROM unfit_fields
)
SELECT source_table, field_name, drift,
    count(*) AS message_count, min(arrived_at) AS first_seen_at, max(arrived_at) AS last_seen_at
FROM findings
JOIN classified_messages USING (message_id)
WHERE outcome IN ('processed', 'failed_apply')
GROUP BY ALL
