SELECT message_id, field_name
FROM envelopes
JOIN image_fields USING (message_id)
JOIN source_columns USING (source_table)
WHERE is_applied AND column_name = field_name AND text IS NOT NULL AND NOT CASE
    WHEN data_type LIKE 'DECIMAL%' THEN regexp_full_match(text, '[+-]?\d+(\.\d+)?')
        AND TRY_CAST(text AS DECIMAL(12, 2)) IS NOT NULL
    WHEN data_type = 'INTEGER' THEN TRY_CAST(text AS INTEGER) IS NOT NULL
    WHEN data_type LIKE 'TIMESTAMP%' THEN TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL
        AND regexp_full_match(text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
    ELSE true
END
