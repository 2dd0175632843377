"""Bootstrap a table from a batch extract of its source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import (
    OFFSETS_PER_MILLISECOND,
    timestamp_literal,
    to_millis,
    since_epoch,
    utc_month,
)
from rowtide.ingest.envelope import get_processed_changes, with_json_texts
from rowtide.ingest.records import (
    RAW_INPUTS,
    VERSION_INPUTS,
    raw_log_rows,
    version_rows,
)
from rowtide.operators.frames import union_by_name
from rowtide.operators.latest import newest
from rowtide.schema import MONEY, POSITION_COLUMNS, ROW_ORDER, TEXT, SourceTable
from rowtide.sinks.loads import atomically
from rowtide.sinks.logs import RAW_CHANGE_LOG
from rowtide.sinks.scratch import materialized, staged
from rowtide.sinks.version_tables import append_versions

_WIRE_FORMAT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def build_snapshot_events(
    extract: DataFrame, table: SourceTable, taken_at: datetime, snapshot: str = "true"
) -> DataFrame:
    """Convert rows to snapshot read events (deletes if `is_deleted`) with the raw log columns.

    These events bypass Kafka and have no position, so a CDC change with the same version takes
    precedence.
    """
    snapshot_ts_ms = F.lit(to_millis(since_epoch(taken_at))).cast("bigint")
    image = F.struct(
        *(
            F.col(name).cast(TEXT).alias(name) if data_type == MONEY else name
            for name, data_type in sorted(table.columns.items())
        )
    )
    is_delete = F.col("is_deleted") != 0
    before = F.when(is_delete, image)
    after = F.when(~is_delete, image)
    op = F.when(is_delete, "d").otherwise("r")
    snapshot_type = F.lit(snapshot)
    source = F.struct(
        snapshot_type.alias("snapshot"),
        F.lit(table.name).alias("table"),
        snapshot_ts_ms.alias("ts_ms"),
    )
    envelope = F.struct(
        after.alias("after"),
        before.alias("before"),
        op.alias("op"),
        source.alias("source"),
        snapshot_ts_ms.alias("ts_ms"),
    )
    events = extract.withColumns(
        {
            "ingested_at": timestamp_literal(taken_at),
            "ingest_month": utc_month(timestamp_literal(taken_at)),
            "source_table": F.lit(table.name),
            "primary_key": F.col(table.key),
            "op": op,
            "event_ts_ms": snapshot_ts_ms,
            "source_ts_ms": snapshot_ts_ms,
            "snapshot": snapshot_type,
            "version": snapshot_ts_ms * OFFSETS_PER_MILLISECOND,
            "before_json": F.nvl(F.to_json(before, _WIRE_FORMAT), F.lit("")),
            "after_json": F.nvl(F.to_json(after, _WIRE_FORMAT), F.lit("")),
            "raw_json": F.to_json(envelope, _WIRE_FORMAT),
        }
    )
    return events.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in POSITION_COLUMNS.items()
        }
    )


def bootstrap(
    extract: DataFrame,
    messages: DataFrame,
    table: SourceTable,
    taken_at: datetime,
    warehouse_dir: str,
) -> DataFrame:
    """Load an extract and subsequent changes, and return the table with each row's latest `op`.

    Earlier changes are ignored because the extract already reflects them, including deletes.
    """
    spark = extract.sparkSession
    snapshot_ts_ms = to_millis(since_epoch(taken_at))
    load_id = f"snapshot-{table.name}-{snapshot_ts_ms}"
    baseline = build_snapshot_events(
        extract.withColumn("is_deleted", F.lit(0)), table, taken_at
    )
    changes = with_json_texts(
        get_processed_changes(messages, table).where(
            f"source_ts_ms >= {snapshot_ts_ms}"
        )
    )
    with (
        staged(
            changes.selectExpr(*dict.fromkeys(RAW_INPUTS + VERSION_INPUTS))
        ) as staged_changes,
        atomically(spark, warehouse_dir, load_id),
    ):
        RAW_CHANGE_LOG.append(
            union_by_name([baseline, raw_log_rows(staged_changes)]),
            warehouse_dir,
            load_id,
        )
        versions = union_by_name([baseline, version_rows(staged_changes, table, "op")])
        columns = [*table.stored_columns, "op"]
        current = materialized(newest(versions, [table.key], ROW_ORDER, columns))
        append_versions(
            spark, lambda _: current.drop("op"), warehouse_dir, load_id, [table]
        )
    return current.select(*table.columns, "op", "is_deleted", "version")
