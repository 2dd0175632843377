SELECT status, count(*) AS result_count, CAST(sum(failed_count) AS BIGINT) AS failed_total,
    max(checked_at) AS latest_checked_at
FROM quality_history_backfill
GROUP BY ALL
