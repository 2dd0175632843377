"""Compute the latest change per key directly from CDC messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.ingest.envelope import get_processed_changes
from rowtide.operators.latest import newest
from rowtide.schema import CHANGE_ORDER, POSITION_KEY
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, ROW_KEY

# Unlike the version, which keeps only five digits of the offset, this ordering never wraps around.
COMMIT_ORDER = ("source_ts_ms", "kafka_offset", "kafka_partition", "kafka_topic")


def get_latest_state(
    messages: DataFrame, order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return each key's latest change by `order`, including deletes, and distinct change count."""
    columns = [
        *ROW_KEY,
        "op",
        "is_deleted",
        "version",
        "kafka_partition",
        "kafka_offset",
    ]
    deduplicated = (
        get_processed_changes(messages)
        .selectExpr(*dict.fromkeys([*columns, *POSITION_KEY, *order]))
        .distinct()
    )
    return newest(
        deduplicated, ROW_KEY_ID_FIRST, order, columns, change_count=F.count("*")
    )


def find_offset_wrap_conflicts(messages: DataFrame) -> DataFrame:
    """Find keys whose served change is stale: a later change in the same millisecond and partition
    got a lower version because its offset crossed a multiple of 100000."""
    group_keys = [*ROW_KEY_ID_FIRST, "source_ts_ms", "kafka_topic", "kafka_partition"]
    latest_per_group = newest(
        get_processed_changes(messages),
        group_keys,
        ["version", "kafka_offset"],
        [*group_keys, "version", "kafka_offset", "op"],
        last=F.max(F.struct("kafka_offset", "op")),
    )
    return (
        newest(latest_per_group, ROW_KEY_ID_FIRST, CHANGE_ORDER)
        .where("last.kafka_offset != kafka_offset")
        .selectExpr(
            *ROW_KEY,
            "source_ts_ms",
            "kafka_offset AS served_offset",
            "op AS served_op",
            "last.kafka_offset AS true_offset",
            "last.op AS true_op",
            "last.op = 'd' AND op != 'd' AS resurrected",
        )
    )
