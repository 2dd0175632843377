"""Readers for change messages in Parquet files or Kafka. All return the same six columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rowtide.schema import POSITION_COLUMNS, TABLES, TEXT, TIME, to_ddl
from rowtide.sinks import folders

MESSAGE_COLUMNS = {
    **POSITION_COLUMNS,
    "message_key": TEXT,
    "message_value": TEXT,
    "arrived_at": TIME,
}

# Limits on the micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30
MAX_BATCH_MESSAGES = 500_000_000


def get_messages_path(data_dir: str) -> str:
    """Return the messages path in `data_dir`: a Parquet file or a directory tree of them."""
    return f"{data_dir}/change_messages.parquet"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = spark.read.schema(to_ddl(MESSAGE_COLUMNS))
    return reader.parquet(get_messages_path(data_dir), recursiveFileLookup=True)


def stream_messages(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the messages in `data_dir`, starting from the earliest file."""
    path = get_messages_path(data_dir)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(to_ddl(MESSAGE_COLUMNS))
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default, Spark ignores files more than a week older than the latest file seen.
        .option("maxFileAge", "36500d")
        .parquet(path, recursiveFileLookup=True)
    )


def build_kafka_options(brokers: str, topic_prefix: str) -> dict[str, str]:
    """Build options to read all ten `<topic_prefix>.<table>` topics from the earliest offset."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(f"{topic_prefix}.{table.name}" for table in TABLES),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
        # Split a high-volume topic partition across multiple tasks.
        "maxRecordsPerPartition": "500000",
    }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message schema."""
    return kafka_df.selectExpr(
        "topic AS kafka_topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "CAST(key AS string) AS message_key",
        "CAST(value AS string) AS message_value",
        "timestamp AS arrived_at",
    )


def stream_topics(
    spark: SparkSession,
    brokers: str,
    topic_prefix: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the CDC topics. Requires Spark's Kafka connector on the classpath."""
    kafka_options = {**build_kafka_options(brokers, topic_prefix), **(options or {})}
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )
