"""Compact the version tables to one row per key, optionally upserting new changes.

Deletes are retained as soft-deleted rows so that a late, older change cannot resurrect a key.
Each table is read and deduplicated once. The aggregation that selects a key's row also records
audit metadata for that key, so a report only needs to scan the new files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.ingest.load import decoded_once
from rowtide.ingest.quarantine import DEAD_LETTER_INPUTS, quarantine_failed_messages
from rowtide.ingest.records import VERSION_INPUTS, version_rows
from rowtide.schema import ROW_ORDER, TABLES, VERSION_COLUMNS, SourceTable
from rowtide.sinks import folders
from rowtide.sinks.version_tables import replace_versions
from rowtide.sources.warehouse import (
    COMPACTED,
    REWRITE_NOTE,
    ROW_KEY,
    StoredWarehouse,
    Warehouse,
)

# During a merge, `REWRITE_NOTE` is non-null only for incoming rows.
_MERGE_VERSIONS_SQL = f"""struct(
    max(version) FILTER (WHERE {REWRITE_NOTE} IS NOT NULL) AS incoming_version,
    max(struct({", ".join(ROW_ORDER)}, is_deleted)) FILTER (WHERE {REWRITE_NOTE} IS NULL) AS stored
)"""
_MERGE_ACTION_SQL = f"""CASE
    WHEN {REWRITE_NOTE}.incoming_version IS NULL THEN 'untouched'
    WHEN {REWRITE_NOTE}.incoming_version < version THEN 'stale'
    WHEN is_deleted != 0 THEN 'deleted'
    WHEN {REWRITE_NOTE}.stored.is_deleted = 0 THEN 'updated'
    ELSE 'inserted'
END"""


def compact(spark: SparkSession, warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write each table's current rows, and report the number of rows dropped per key."""
    target = _get_overwrite_target(spark, warehouse, output_dir)
    compacted = replace_versions(
        spark, partial(compacted_rows, warehouse), target, COMPACTED
    )
    rows_dropped_sql = f"coalesce({REWRITE_NOTE}, 0) AS rows_dropped"
    return compacted.stacked(
        TABLES, lambda _: [*VERSION_COLUMNS, rows_dropped_sql]
    ).select(*ROW_KEY, "version", "is_deleted", "ingested_at", "rows_dropped")


def compacted_rows(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    """Return each key's current row. `REWRITE_NOTE` counts dropped rows and may be null for zero."""
    return warehouse.merged(table, **{REWRITE_NOTE: F.count("*") - 1})


def merge(messages: DataFrame, warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Upsert messages into the tables, quarantine failed ones and report each key's merge action."""
    spark = messages.sparkSession
    with decoded_once(messages, *VERSION_INPUTS, *DEAD_LETTER_INPUTS) as decoded:
        quarantine_failed_messages(decoded, output_dir)
        merged = replace_versions(
            spark,
            lambda table: upsert_rows(warehouse, table, version_rows(decoded, table)),
            _get_overwrite_target(spark, warehouse, output_dir),
            COMPACTED,
        )

    def get_report_columns(table: SourceTable) -> list[str]:
        updated_at_sql = (
            "updated_at" if "updated_at" in table.columns else "timestamp(NULL)"
        )
        return [
            f"{REWRITE_NOTE} AS action",
            "version",
            "is_deleted",
            f"{updated_at_sql} AS updated_at",
        ]

    return merged.stacked(TABLES, get_report_columns)


def upsert_rows(
    warehouse: Warehouse, table: SourceTable, incoming: DataFrame
) -> DataFrame:
    """Return each key's latest row, stored or incoming, with the merge action in `REWRITE_NOTE`."""
    flagged_incoming = incoming.withColumn(REWRITE_NOTE, F.lit(True))
    latest_versions = warehouse.merged(
        table, flagged_incoming, **{REWRITE_NOTE: F.expr(_MERGE_VERSIONS_SQL)}
    )
    return latest_versions.withColumn(REWRITE_NOTE, F.expr(_MERGE_ACTION_SQL))


def _get_overwrite_target(
    spark: SparkSession, source: Warehouse, output_dir: str
) -> StoredWarehouse:
    """Return the warehouse snapshot to overwrite.

    For an in-place rewrite this is the snapshot that was read, which excludes any later loads.
    """
    target = StoredWarehouse(spark, output_dir)
    if not isinstance(source, StoredWarehouse):
        return target
    source_path, target_path = (
        folders.qualify_path(spark, warehouse.loads.folder)
        for warehouse in (source, target)
    )
    return source if source_path == target_path else target
