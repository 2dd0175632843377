WITH RECURSIVE reach AS (
    SELECT source_table, primary_key, 0 AS depth,
        source_table AS root_table, primary_key AS root_key
    FROM all_current
    WHERE gone
    UNION
    SELECT r.source_table, r.primary_key, depth + 1, root_table, root_key
    FROM reach
    JOIN row_references r ON parent_table = reach.source_table AND parent_key = reach.primary_key
)
SELECT * FROM reach
QUALIFY depth > 0 AND row_number() OVER (
    PARTITION BY source_table, primary_key ORDER BY depth, root_table, root_key
) = 1
