SELECT count(*) AS raw_events,
    count(DISTINCT source_table) AS source_tables,
    coalesce(strftime(max(ingested_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g'), 'no events')
        AS latest_event,
    (SELECT count(*) FILTER (level = 'ERROR') FROM processor_log) AS failed_events,
    (SELECT count(*) FILTER (status = 'FAIL') FROM quality_check_run) AS quality_failures
FROM raw_events
