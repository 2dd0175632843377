SELECT table_name[5:] AS source_table, column_name, data_type, ordinal_position = 1 AS is_key
FROM information_schema.columns
WHERE starts_with(table_name, 'cur_')
    AND column_name NOT IN ('is_deleted', 'version', 'ingested_at')
