SELECT kafka_topic,
    count(*) AS event_count,
    max(ingested_at) AS latest_ingested_at,
    epoch_ms(nullif(max(source_ts_ms), 0)) AT TIME ZONE 'UTC' AS latest_source_at,
    epoch_us(latest_ingested_at) // 1000 - nullif(max(source_ts_ms), 0) AS source_lag_ms,
    (epoch_us(max(max(ingested_at)) OVER ()) - epoch_us(latest_ingested_at)) // 1000 AS behind_ms
FROM raw_events
GROUP BY kafka_topic
