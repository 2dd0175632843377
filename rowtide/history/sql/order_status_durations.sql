SELECT previous_state AS from_status, state AS to_status,
    count(*) AS transition_count,
    CAST(sum(ms_in_previous) AS DOUBLE) / count(*) AS mean_ms,
    list_sort(list(ms_in_previous))[(count(*) * 50 + 99) // 100] AS median_ms,
    list_sort(list(ms_in_previous))[(count(*) * 95 + 99) // 100] AS p95_ms,
    max(ms_in_previous) AS max_ms
FROM status_spells
WHERE source_table = 'orders' AND previous_state IS NOT NULL
GROUP BY ALL
