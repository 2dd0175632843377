-- One row per id and version, with its commit time.
SELECT *,
    version // 100000 AS source_ms,
    epoch_ms(version // 100000) AT TIME ZONE 'UTC' AS source_time,
    is_deleted != 0 OR deleted_at IS NOT NULL AS gone
FROM all_versions
QUALIFY row_number() OVER (
    PARTITION BY source_table, primary_key, version ORDER BY ingested_at DESC
) = 1
