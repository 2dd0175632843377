"""Rebuild the version tables from the raw log, which is kept beyond Kafka topic retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.ingest.drift import build_evolved_rows
from rowtide.ingest.envelope import IS_PROCESSED
from rowtide.ingest.load import decoded_once
from rowtide.ingest.records import VERSION_INPUTS, version_rows
from rowtide.schema import POSITION_KEY, TABLES, SourceTable
from rowtide.sinks.logs import RAW_CHANGE_LOG
from rowtide.sinks.version_tables import create_version_tables, replace_versions
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, StoredWarehouse


def restore_versions(
    spark: SparkSession, warehouse_dir: str, force: bool = False
) -> None:
    """Overwrite the version tables from the raw log, keeping columns added by schema evolution.

    Raises ValueError if a stored version is missing from the log. `force` skips that check and is
    required to restore unreadable tables.
    """
    if not RAW_CHANGE_LOG.exists(spark, warehouse_dir):
        raise ValueError(f"{warehouse_dir} has no raw log to restore from.")
    create_version_tables(spark, warehouse_dir)
    warehouse = StoredWarehouse(spark, warehouse_dir)
    added_columns = {table: warehouse.added_columns(table) for table in TABLES}
    messages = RAW_CHANGE_LOG.read_loads(spark, warehouse.loads).selectExpr(
        *POSITION_KEY, "raw_json AS message_value", "ingested_at AS arrived_at"
    )
    has_added_columns = any(added_columns.values())
    with decoded_once(
        messages, "primary_key", *VERSION_INPUTS, widen=has_added_columns
    ) as decoded:

        def build_restored_rows(table: SourceTable) -> DataFrame:
            if added_columns[table]:
                return build_evolved_rows(decoded, table, added_columns[table])
            return version_rows(decoded, table)

        if not force:
            versions = warehouse.stacked(TABLES, lambda _: ["version"])
            missing_count = versions.join(
                decoded.where(IS_PROCESSED), [*ROW_KEY_ID_FIRST, "version"], "anti"
            ).count()
            if missing_count:
                raise ValueError(
                    f"The raw log of {warehouse_dir} lacks {missing_count} stored rows."
                )
        replace_versions(spark, build_restored_rows, warehouse, "restored")
