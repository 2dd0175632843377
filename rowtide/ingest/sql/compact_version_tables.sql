SELECT source_table, primary_key, kept.version, kept.is_deleted, kept.ingested_at,
    count(*) - 1 AS rows_dropped
FROM all_current kept
JOIN all_versions USING (source_table, primary_key)
GROUP BY ALL
