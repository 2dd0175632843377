SELECT source_table, primary_key,
    CASE
        WHEN incoming.version IS NULL THEN 'untouched'
        WHEN NOT winner.is_incoming THEN 'stale'
        WHEN incoming.is_deleted = 1 THEN 'deleted'
        WHEN stored.is_deleted IS DISTINCT FROM 0 THEN 'inserted'
        ELSE 'updated'
    END AS action,
    winner.version, winner.is_deleted, winner.updated_at
FROM merged_rows winner
LEFT JOIN all_current stored USING (source_table, primary_key)
LEFT JOIN latest_changes incoming USING (source_table, primary_key)
