"""Kafka topic metrics, computed over all messages without parsing their payloads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, period_end
from rowtide.operators.ordered import OrderedRows, running_max

_PARTITION_KEY = ("kafka_topic", "kafka_partition")
_LOG2_OFFSETS_PER_BLOCK = 10

# A sketch of this size has an error below 0.04% of a topic's messages. With the threshold at 0.15%,
# every key with at least 0.2% is reported, and no key below 0.1% is.
_MAX_TRACKED_KEYS = 10_000
_HOT_KEY_MIN_SHARE = 0.0015


def compute_lag_snapshots(
    messages: DataFrame, consumer_group: str, interval: timedelta = HOUR
) -> DataFrame:
    """Compute the per-partition lag of a consumer that catches up once per interval."""
    offset_ranges = messages.groupBy(
        *_PARTITION_KEY, period_end("arrived_at", interval).alias("captured_at")
    ).agg(
        F.min("kafka_offset").alias("least"), (F.max("kafka_offset") + 1).alias("next")
    )
    # These windows stay small because they hold only one row per interval.
    partition_window = Window.partitionBy(*_PARTITION_KEY)
    preceding_window = partition_window.orderBy("captured_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    current_offset = F.coalesce(
        F.max("next").over(preceding_window), F.min("least").over(partition_window)
    )
    return offset_ranges.select(
        "captured_at",
        F.lit(consumer_group).alias("consumer_group"),
        *_PARTITION_KEY,
        current_offset.alias("current_offset"),
        F.greatest("next", current_offset).alias("high_watermark"),
    ).selectExpr("*", "high_watermark - current_offset AS offset_lag")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between two messages in a partition.

    Offsets are grouped into blocks of bounded size, and only the first and last offsets of each
    consecutive run are sorted across blocks.
    """
    block = F.shiftright("kafka_offset", _LOG2_OFFSETS_PER_BLOCK)
    boundary_flags_sql = """transform(present, (message, i) -> struct(
        message.kafka_offset,
        message.arrived_at,
        get(present, i - 1).kafka_offset + 1 IS DISTINCT FROM message.kafka_offset AS starts_run,
        get(present, i + 1).kafka_offset - 1 IS DISTINCT FROM message.kafka_offset AS ends_run))"""
    run_boundaries = (
        messages.groupBy(block, *_PARTITION_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("kafka_offset", "arrived_at"))).alias(
                "present"
            )
        )
        .selectExpr(*_PARTITION_KEY, f"inline({boundary_flags_sql})")
        .where("starts_run OR ends_run")
    )
    return (
        OrderedRows.of(run_boundaries, _PARTITION_KEY, ["kafka_offset"])
        .over_earlier(previous=running_max("kafka_offset"))
        .rows.where("starts_run AND kafka_offset > previous + 1")
        .selectExpr(
            *_PARTITION_KEY,
            "previous + 1 AS first_missing",
            "kafka_offset - 1 AS last_missing",
            "kafka_offset - previous - 1 AS missing_count",
            "arrived_at AS resumed_at",
        )
    )


def find_hot_keys(messages: DataFrame) -> DataFrame:
    """Find keys with a large share of their topic, shuffling one sketch per task and topic."""
    max_hot_keys = int(1 / _HOT_KEY_MIN_SHARE) + 1
    return (
        messages.where("message_key IS NOT NULL")
        .groupBy("kafka_topic")
        .agg(
            F.expr(
                f"approx_top_k(message_key, {max_hot_keys}, {_MAX_TRACKED_KEYS}) AS frequent"
            ),
            F.count("*").alias("topic_rows"),
        )
        .selectExpr(
            "kafka_topic",
            "inline(frequent) AS (message_key, estimated_rows)",
            "topic_rows",
        )
        .where(f"estimated_rows >= {_HOT_KEY_MIN_SHARE} * topic_rows")
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that appear in multiple partitions and so cannot be ordered by offset."""
    per_partition = messages.where("message_key IS NOT NULL").groupBy(
        "message_key", *_PARTITION_KEY
    )
    return (
        per_partition.count()
        .groupBy("kafka_topic", "message_key")
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("count").alias("deliveries"),
            (F.sum("count") - F.max("count")).alias("stray_deliveries"),
        )
        .where("partition_count > 1")
    )
