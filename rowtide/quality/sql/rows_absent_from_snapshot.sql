SELECT source_table, primary_key, version, source_time AS last_changed_at, snapshot_at
FROM all_current
JOIN (
    SELECT source_table, epoch_ms(min(source_ts_ms)) AT TIME ZONE 'UTC' AS snapshot_at
    FROM raw_events
    WHERE op = 'r' AND source_ts_ms > 0
    GROUP BY source_table
) USING (source_table)
ANTI JOIN (
    SELECT source_table,
        coalesce(image ->> key_column, TRY_CAST(message_key AS JSON) ->> key_column) AS primary_key
    FROM classified_messages
    WHERE message_value IS NOT NULL
) USING (source_table, primary_key)
WHERE source_table IN ('customers', 'sellers', 'products', 'inventory')
    AND is_deleted = 0
    AND source_time < snapshot_at
