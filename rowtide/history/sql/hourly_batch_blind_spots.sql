SELECT source_table, state AS status,
    count(*) AS spell_count,
    count(*) FILTER ((source_ms + 3599999) // 3600000 * 3600000 >= end_ms) AS missed_count,
    missed_count / spell_count AS missed_share
FROM status_spells
WHERE is_deleted = 0
GROUP BY source_table, state
