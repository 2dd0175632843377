-- The current rows of all tables once the messages are applied.
SELECT *
FROM (
    SELECT *, false AS is_incoming FROM all_current
    UNION ALL BY NAME
    SELECT *, true AS is_incoming FROM latest_changes
)
QUALIFY row_number() OVER (
    PARTITION BY source_table, primary_key ORDER BY version DESC, is_incoming DESC
) = 1
