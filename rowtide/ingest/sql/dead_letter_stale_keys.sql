SELECT source_table, primary_key,
    count(*) AS open_failures,
    max(failure.version) AS failed_version,
    min(failure.arrived_at) AS stale_since,
    applied.version AS applied_version
FROM classified_messages failure
LEFT JOIN latest_changes applied USING (source_table, primary_key)
WHERE fault = 'bad_value' AND (applied.version IS NULL OR applied.version < failure.version)
GROUP BY ALL
