WITH usual AS (
    SELECT *, mode(kafka_partition) OVER (PARTITION BY kafka_topic, message_key) AS home
    FROM change_messages
    WHERE message_key IS NOT NULL
)
SELECT kafka_topic, message_key,
    count(DISTINCT kafka_partition) AS partition_count,
    count(*) AS deliveries,
    count(*) FILTER (kafka_partition != home) AS stray_deliveries
FROM usual
GROUP BY ALL
HAVING partition_count > 1
