SELECT 'table_op' AS grain, source_table, op, count(*) AS event_count FROM raw_events GROUP BY ALL
UNION ALL
SELECT 'table', source_table, '', count(*) FROM raw_events GROUP BY ALL
UNION ALL
SELECT 'all', '', '', count(*) FROM raw_events
