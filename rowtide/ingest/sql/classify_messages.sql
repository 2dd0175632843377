SELECT kafka_topic, kafka_partition, kafka_offset, outcome, fault AS reason
FROM change_messages
JOIN classified_messages USING (kafka_topic, kafka_partition, kafka_offset)
