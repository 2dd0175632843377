WITH arrivals AS (
    SELECT source_table, primary_key, version, min(ingested_at) AS first_ingested_at
    FROM all_versions
    GROUP BY ALL
)
SELECT *,
    min(first_ingested_at) OVER (
        PARTITION BY source_table, primary_key ORDER BY version
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS overtaken_at,
    (epoch_us(first_ingested_at) - epoch_us(overtaken_at)) // 1000 AS late_by_ms
FROM arrivals
QUALIFY overtaken_at < first_ingested_at
