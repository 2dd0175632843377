"""Write metrics for the version tables: ingest latency, late arrivals and key cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import millis_between, source_ms, utc_date
from rowtide.operators.ordered import OrderedRows, running_min
from rowtide.schema import TABLES
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, ROW_KEY, Warehouse

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Distinct counts are exact up to 8192, and have a standard error of 1.1% above that.
_LOG2_SKETCH_SIZE = 13


def get_all_writes(warehouse: Warehouse) -> DataFrame:
    return warehouse.stacked(TABLES, lambda _: ["version", "ingested_at"])


def find_late_arrivals(warehouse: Warehouse) -> DataFrame:
    """Find versions that were first written after a higher version of the same key."""

    def get_first_writes(writes: DataFrame) -> DataFrame:
        first_ingested_at = F.min("ingested_at").alias("first_ingested_at")
        return writes.groupBy(*ROW_KEY_ID_FIRST, "version").agg(first_ingested_at)

    return (
        OrderedRows.of_table(
            get_all_writes(warehouse), ROW_KEY_ID_FIRST, ["version"], get_first_writes
        )
        .over_later(overtaken_at=running_min("first_ingested_at"))
        .rows.where("overtaken_at < first_ingested_at")
        .select(*ROW_KEY, "version", "first_ingested_at", "overtaken_at")
        .withColumn("late_by_ms", millis_between("overtaken_at", "first_ingested_at"))
    )


def estimate_delay_percentiles(warehouse: Warehouse) -> DataFrame:
    """Estimate percentiles of commit-to-write latency per table and day."""
    delay_ms = F.unix_millis("ingested_at") - source_ms("version")
    return (
        get_all_writes(warehouse)
        .groupBy("source_table", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(delay_ms, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(delay_ms).alias("max_ms"),
        )
        .selectExpr(
            "source_table",
            "ingest_date",
            "row_count",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
            "max_ms",
        )
    )


def estimate_distinct_changed_keys(warehouse: Warehouse) -> DataFrame:
    """Estimate the distinct keys written per table for each day and its trailing week.

    The input is scanned once; each week is the union of seven daily sketches. A theta sketch keeps
    the smallest hashes, so its estimate does not depend on row order or partitioning.
    """
    daily_sketches = (
        get_all_writes(warehouse)
        .groupBy("source_table", utc_date("ingested_at").alias("day"))
        .agg(
            F.count("*").alias("day_rows"),
            # Hash the key first because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("primary_key"), _LOG2_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    weekly_sketch = F.theta_union_agg("sketch", _LOG2_SKETCH_SIZE)
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("source_table", F.date_add("day", "age").alias("ingest_date"))
        .agg(
            F.expr("max(if(age = 0, day_rows, NULL)) AS row_count"),
            F.expr("max(if(age = 0, theta_sketch_estimate(sketch), NULL)) AS keys_day"),
            F.theta_sketch_estimate(weekly_sketch).alias("keys_week"),
        )
        .where("row_count IS NOT NULL")
    )
