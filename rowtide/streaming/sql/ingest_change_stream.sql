SELECT sink, source_table, count(*) AS row_count, count(DISTINCT primary_key) AS key_count,
    count(*) FILTER (is_deleted = 1) AS delete_count, max(version) AS max_version
FROM (
    SELECT 'raw' AS sink, * FROM raw_events
    UNION ALL BY NAME
    SELECT 'cur' AS sink, * FROM typed_row_versions
)
GROUP BY ALL
UNION ALL
SELECT if(level = 'INFO', 'log_info', 'log_error'), source_table, count(*), NULL, NULL, NULL
FROM processor_log
GROUP BY level, source_table
