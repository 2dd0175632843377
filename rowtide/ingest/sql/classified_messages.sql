SELECT e.*,
    c.column_name AS key_column,
    coalesce(id.text, 'None') AS primary_key,
    CASE
        WHEN message_value IS NULL THEN 'tombstone'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(op, '') = '' THEN 'no_op'
        WHEN coalesce(len(json_keys(image)), 0) = 0 THEN 'no_image'
        WHEN id.field_name IS NULL THEN 'no_key'
        WHEN id.text IS NULL THEN 'null_key'
        WHEN unfit.message_id IS NOT NULL THEN 'bad_value'
    END AS fault,
    CASE
        WHEN fault IN ('tombstone', 'no_op', 'no_image') THEN 'skipped'
        WHEN fault IN ('bad_json', 'no_key') THEN 'failed_parse'
        WHEN fault IN ('null_key', 'bad_value') THEN 'failed_apply'
        ELSE 'processed'
    END AS outcome
FROM envelopes e
LEFT JOIN (SELECT DISTINCT message_id FROM unfit_fields) unfit USING (message_id)
LEFT JOIN source_columns c ON c.source_table = e.source_table AND c.is_key
LEFT JOIN image_fields id
    ON id.message_id = e.message_id AND id.is_applied AND id.field_name = c.column_name
