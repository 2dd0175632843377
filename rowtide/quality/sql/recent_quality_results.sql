SELECT row_number() OVER (ORDER BY checked_at DESC, check_name) AS list_position, r.*, details
FROM quality_history_backfill r
JOIN critical_checks USING (check_name)
QUALIFY list_position <= 50
