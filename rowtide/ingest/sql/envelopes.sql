-- One row per distinct message, with its envelope taken apart.
WITH parsed AS (
    SELECT *, count(*) AS deliveries, TRY_CAST(message_value AS JSON) AS document
    FROM change_messages
    GROUP BY ALL
), unwrapped AS (
    SELECT *, if(json_exists(document, '$.payload'), (document -> 'payload'), document) AS envelope
    FROM parsed
)
SELECT *,
    row_number() OVER (ORDER BY kafka_topic, kafka_partition, kafka_offset) AS message_id,
    envelope ->> 'op' AS op,
    coalesce(nullif(envelope ->> '$.source.table', ''), string_split(kafka_topic, '.')[-1])
        AS source_table,
    if(op = 'd', (envelope -> 'before'), (envelope -> 'after')) AS image,
    if(op = 'd', 1, 0) AS is_deleted,
    coalesce(TRY_CAST(envelope ->> 'ts_ms' AS BIGINT), 0) AS event_ts_ms,
    coalesce(nullif(TRY_CAST(envelope ->> '$.source.ts_ms' AS BIGINT), 0), event_ts_ms)
        AS source_ts_ms,
    source_ts_ms * 100000 + greatest(kafka_offset, 0) % 100000 AS version,
    coalesce(nullif(envelope ->> '$.source.snapshot', ''), 'false') AS snapshot
FROM unwrapped
