SELECT r.source_table, r.primary_key, column_name, parent_key,
    if(parent.is_deleted IS NULL, 'missing', 'deleted') AS problem
FROM row_references r
LEFT JOIN all_current parent
    ON parent.source_table = parent_table AND parent.primary_key = parent_key
WHERE r.is_deleted = 0 AND parent.is_deleted IS DISTINCT FROM 0
