-- One row per message, side and field of that image. Numbers lose their fractional zeros.
SELECT message_id, side, field.key AS field_name,
    side = if(op = 'd', 'before', 'after') AS is_applied,
    field.type = 'VARCHAR' AS is_string,
    CASE field.type
        WHEN 'NULL' THEN NULL
        WHEN 'VARCHAR' THEN field.value ->> '$'
        WHEN 'DOUBLE' THEN regexp_replace(field.value, '\.0$', '')
        ELSE CAST(json_normalize(field.value) AS VARCHAR)
    END AS text
FROM (SELECT *, unnest(['before', 'after']) AS side FROM envelopes),
    LATERAL json_each((envelope -> side)) AS field
WHERE json_type(envelope, side) = 'OBJECT'
