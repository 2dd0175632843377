"""Reconcile a table with a batch extract of its source, without a full rebuild."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rowtide.functions.times import OFFSETS_PER_MILLISECOND, to_millis, since_epoch
from rowtide.ingest.snapshot import build_snapshot_events
from rowtide.schema import SourceTable
from rowtide.sinks.loads import atomically, new_load_id
from rowtide.sinks.logs import RAW_CHANGE_LOG
from rowtide.sinks.scratch import materialized
from rowtide.sinks.version_tables import append_versions
from rowtide.sources.warehouse import Warehouse

# Value of the raw log's `snapshot` column for correction events.
RESYNC = "resync"


def resync(
    extract: DataFrame, table: SourceTable, taken_at: datetime, warehouse_dir: str
) -> DataFrame:
    """Append and return a correction for each primary key whose row differs from the extract.

    Corrections are versioned at the extract time, so they never override newer changes and reruns
    are idempotent. The `action` column is 'insert', 'revive', 'update' or 'delete'.
    """
    spark = extract.sparkSession
    version = to_millis(since_epoch(taken_at)) * OFFSETS_PER_MILLISECOND
    row_struct = f"struct({', '.join(table.columns)})"
    stored = (
        Warehouse.open(spark, warehouse_dir)
        .current(table, *table.columns, "is_deleted", "version")
        .selectExpr(
            table.key, f"{row_struct} AS stored", "is_deleted = 0 AS is_live", "version"
        )
    )
    corrections = materialized(
        extract.selectExpr(table.key, f"{row_struct} AS truth")
        .join(stored, table.key, "full")
        .where(f"version IS NULL OR version < {version}")
        .where("truth IS DISTINCT FROM if(is_live, stored, NULL)")
        .selectExpr(
            table.key,
            """CASE WHEN truth IS NULL THEN 'delete' WHEN version IS NULL THEN 'insert'
                WHEN is_live THEN 'update' ELSE 'revive' END AS action""",
            *(
                f"coalesce(truth, stored).{name} AS {name}"
                for name in list(table.columns)[1:]
            ),
            "int(truth IS NULL) AS is_deleted",
            f"{version}L AS version",
            "version AS replaced_version",
        )
    )
    if not corrections.isEmpty():
        events = build_snapshot_events(corrections, table, taken_at, RESYNC)
        load_id = new_load_id(RESYNC)
        rows = events.select(*table.stored_columns)
        with atomically(spark, warehouse_dir, load_id):
            RAW_CHANGE_LOG.append(events, warehouse_dir, load_id)
            append_versions(spark, lambda _: rows, warehouse_dir, load_id, [table])
    return corrections
