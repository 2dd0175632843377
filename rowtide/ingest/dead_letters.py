"""Read, redrive and report on the dead-letter queue."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.ingest.envelope import IS_PROCESSED, get_processed_changes, decode
from rowtide.ingest.load import load_messages
from rowtide.ingest.repairs import repair
from rowtide.operators.joins import lookup_join, semi_join
from rowtide.operators.latest import newest
from rowtide.schema import POSITION_KEY, ROW_ORDER, TABLES
from rowtide.sinks.loads import derive_load_id
from rowtide.sinks.logs import (
    DEAD_LETTERS,
    PROCESSOR_LOG,
    RAW_CHANGE_LOG,
    RECOVERED_DEAD_LETTERS,
)
from rowtide.sinks.scratch import materialized
from rowtide.sources.messages import MESSAGE_COLUMNS
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, ROW_KEY, Warehouse


def read_quarantined(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the dead letters that have not been recovered."""
    recovered = RECOVERED_DEAD_LETTERS.read(spark, warehouse_dir)
    return DEAD_LETTERS.read(spark, warehouse_dir).join(
        recovered, list(POSITION_KEY), "left_anti"
    )


def read_dead_letters_with_log_counts(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return each dead letter with its counts of ERROR log entries and raw log rows."""
    dead_letters = DEAD_LETTERS.read(spark, warehouse_dir).drop(
        "deliveries", "error_detail"
    )
    logs_by_count_column = {
        "error_rows": PROCESSOR_LOG.read(spark, warehouse_dir).where("level = 'ERROR'"),
        "raw_rows": RAW_CHANGE_LOG.read(spark, warehouse_dir).join(
            dead_letters, [*POSITION_KEY], "semi"
        ),
    }
    for count_column, log_rows in logs_by_count_column.items():
        counts = log_rows.groupBy(*POSITION_KEY).agg(F.count("*").alias(count_column))
        dead_letters = dead_letters.join(counts, list(POSITION_KEY), "left")
    return dead_letters.fillna(0, list(logs_by_count_column))


def redrive(
    spark: SparkSession,
    warehouse_dir: str,
    repair_fn: Callable[[DataFrame], DataFrame] = repair,
) -> None:
    """Repair quarantined messages, load those that are now valid and mark them as recovered.

    `repair_fn` returns the messages with a `repairs` column describing the fixes applied. A repaired
    message keeps its Kafka position and commit time, so it sorts correctly among its key's versions.
    """
    quarantined = read_quarantined(spark, warehouse_dir).selectExpr(*MESSAGE_COLUMNS)
    repaired = materialized(repair_fn(quarantined))
    recovered = materialized(
        get_processed_changes(repaired).selectExpr(
            *MESSAGE_COLUMNS | RECOVERED_DEAD_LETTERS.columns
        )
    )
    if recovered.isEmpty():
        return
    # If the job fails before recording the recovery, a rerun finds the same dead letters and
    # overwrites this load.
    load_id = derive_load_id(recovered, "redrive")
    load_messages(recovered.selectExpr(*MESSAGE_COLUMNS), warehouse_dir, load_id)
    RECOVERED_DEAD_LETTERS.append(recovered, warehouse_dir, load_id)


def build_redrive_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report the status of each dead letter: still 'quarantined', 'applied' as its key's current
    row, or recovered but 'superseded' by a newer change."""
    recovered = RECOVERED_DEAD_LETTERS.read(spark, warehouse_dir).drop("arrived_at")
    versions = Warehouse.open(spark, warehouse_dir).stacked(TABLES, lambda _: ROW_ORDER)
    latest_versions = newest(
        semi_join(versions, recovered.select(*ROW_KEY_ID_FIRST)),
        ROW_KEY_ID_FIRST,
        ROW_ORDER,
        POSITION_KEY,
    )
    return (
        DEAD_LETTERS.read(spark, warehouse_dir)
        .join(recovered, list(POSITION_KEY), "left")
        .join(
            latest_versions.selectExpr("*", "true AS is_current"),
            list(POSITION_KEY),
            "left",
        )
        .selectExpr(
            *POSITION_KEY,
            "reason",
            "error_detail",
            """CASE WHEN is_current THEN 'applied' WHEN version IS NOT NULL THEN 'superseded'
                ELSE 'quarantined' END AS status""",
            "repairs",
            *ROW_KEY,
            "version",
        )
    )


def find_stale_keys(messages: DataFrame) -> DataFrame:
    """Find keys with a 'bad_value' failure that is newer than all of their applied changes."""
    attempts = materialized(
        decode(messages)
        .where(f"{IS_PROCESSED} OR reason = 'bad_value'")
        .selectExpr(
            *ROW_KEY,
            "version",
            f"if({IS_PROCESSED}, NULL, struct({', '.join(POSITION_KEY)}, arrived_at)) AS failure",
        )
        .groupBy(*ROW_KEY, "failure")
        .agg(F.max("version").alias("version"))
    )
    applied = attempts.where("failure IS NULL").selectExpr(
        *ROW_KEY, "version AS applied_version"
    )
    return (
        lookup_join(attempts.where("failure IS NOT NULL"), applied, *ROW_KEY_ID_FIRST)
        .where("applied_version IS NULL OR applied_version < version")
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("open_failures"),
            F.max("version").alias("failed_version"),
            F.min("failure.arrived_at").alias("stale_since"),
            F.max("applied_version").alias("applied_version"),
        )
    )
