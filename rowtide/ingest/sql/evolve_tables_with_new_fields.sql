SELECT l.source_table, primary_key, field_name, text AS field_value, version
FROM latest_changes l
JOIN image_fields USING (message_id)
ANTI JOIN source_columns c ON c.source_table = l.source_table AND column_name = field_name
WHERE is_applied AND text IS NOT NULL
