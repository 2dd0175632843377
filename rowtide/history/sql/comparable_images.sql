-- Per message and side, the image's non-null source columns.
SELECT message_id, side, list((field_name, is_string, text) ORDER BY field_name) AS fields
FROM envelopes
JOIN image_fields USING (message_id)
JOIN source_columns USING (source_table)
WHERE field_name = column_name AND text IS NOT NULL
GROUP BY ALL
