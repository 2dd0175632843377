SELECT check_name, check_level, severity,
    if(count(primary_key) = 0, 'PASS', 'FAIL') AS status,
    count(primary_key) AS failed_count,
    details
FROM critical_checks
LEFT JOIN quality_violating_rows USING (check_name)
GROUP BY ALL
