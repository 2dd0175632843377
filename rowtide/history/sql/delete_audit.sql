WITH steps AS (
    SELECT *, lag(gone) OVER (PARTITION BY source_table, primary_key ORDER BY version) AS was_gone
    FROM all_history
)
SELECT source_table, primary_key,
    arg_max(CASE WHEN is_deleted != 0 THEN 'physical' WHEN gone THEN 'soft' ELSE 'restored' END,
        version) AS state,
    min(source_time) FILTER (gone) AS first_deleted_at,
    count(*) FILTER (was_gone AND NOT gone) AS times_restored
FROM steps
GROUP BY ALL
HAVING bool_or(gone)
