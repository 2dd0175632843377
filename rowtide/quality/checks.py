"""The five critical data quality checks, evaluated on all current rows, including deleted ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, timestamp_literal, period_end
from rowtide.functions.totals import sum_counts
from rowtide.operators.frames import union_by_name
from rowtide.operators.joins import lookup_join
from rowtide.operators.ranking import get_top_n
from rowtide.operators.timeline import (
    compute_daily_deltas,
    compute_running_totals,
    with_product_delta,
)
from rowtide.plans.marts import IS_CANCELLED, IS_SUCCESSFUL
from rowtide.schema import (
    INVENTORY,
    MONEY,
    ORDERS,
    PAYMENTS,
    ROW_ORDER,
    STOCK_MOVEMENTS,
    SourceTable,
)
from rowtide.sinks.logs import QUALITY_RESULTS, new_load_id
from rowtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A data quality rule that fails for rows of `table` matching the SQL predicate `violation`.

    If the rule concerns the row's parent, `about` is the parent table.
    """

    name: str
    table: SourceTable
    violation: str
    details: str
    level: str = "warehouse"
    severity: str = "CRITICAL"
    about: SourceTable | None = None

    @property
    def subject(self) -> SourceTable:
        return self.about or self.table


# Check definitions. Their names and levels are persisted with the results.
NEGATIVE_TOTAL = Check(
    "orders_non_negative_total",
    ORDERS,
    "order_total < 0",
    "No order has a total below zero.",
)
NEGATIVE_STOCK = Check(
    "inventory_non_negative",
    INVENTORY,
    "quantity_on_hand < 0",
    "No stock level is below zero.",
)
MISSING_PAID_AT = Check(
    "successful_payment_has_paid_at",
    PAYMENTS,
    f"{IS_SUCCESSFUL} AND paid_at IS NULL",
    "Every successful payment says when it was made.",
)
ZERO_QUANTITY_MOVEMENT = Check(
    "stock_movement_non_zero",
    STOCK_MOVEMENTS,
    "quantity_delta = 0",
    "Every stock movement moves at least one unit.",
)
PAID_BUT_CANCELLED = Check(
    "cancelled_orders_excluded_from_revenue",
    PAYMENTS,
    f"{IS_SUCCESSFUL} AND {IS_CANCELLED}",
    "No cancelled order keeps a successful payment; any that does needs a revenue adjustment.",
    level="mart",
    about=ORDERS,
)
CHECKS = (
    NEGATIVE_TOTAL,
    NEGATIVE_STOCK,
    MISSING_PAID_AT,
    ZERO_QUANTITY_MOVEMENT,
    PAID_BUT_CANCELLED,
)

# Columns the checks read from each table. The first is reported as `checked_value` for review.
_CHECKED_COLUMNS = {
    ORDERS: ("order_total", "order_status"),
    INVENTORY: ("quantity_on_hand",),
    PAYMENTS: ("amount", "order_id", "payment_status", "paid_at"),
    STOCK_MOVEMENTS: ("quantity_delta", "order_id"),
}


def find_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per failed check for each current record."""
    return union_by_name(
        _find_table_violations(warehouse, table) for table in _CHECKED_COLUMNS
    )


def _get_rows_to_check(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    return warehouse.current(table, *_CHECKED_COLUMNS[table], "version", "is_deleted")


def _find_table_violations(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    df = _get_rows_to_check(warehouse, table)
    if table is PAYMENTS:
        orders = _get_rows_to_check(warehouse, ORDERS).select(
            "order_id", "order_status"
        )
        df = lookup_join(
            df.where(IS_SUCCESSFUL), orders.where(IS_CANCELLED), "order_id"
        )
    checks = [check for check in CHECKS if check.table is table]
    stack_args = ", ".join(f"'{check.name}', {check.violation}" for check in checks)
    return (
        df.selectExpr(
            "*", f"stack({len(checks)}, {stack_args}) AS (check_name, is_broken)"
        )
        .where("is_broken")
        .selectExpr(
            "check_name",
            f"'{table.name}' AS source_table",
            f"{table.key} AS primary_key",
            "version",
            "is_deleted",
            f"CAST({_CHECKED_COLUMNS[table][0]} AS {MONEY}) AS checked_value",
            (
                "order_id"
                if "order_id" in table.columns
                else "CAST(NULL AS string) AS order_id"
            ),
        )
    )


def evaluate_checks(warehouse: Warehouse) -> DataFrame:
    """Return one row per check with its status and violation count."""
    counts = [
        sum_counts(f"check_name = '{check.name}'").alias(check.name) for check in CHECKS
    ]
    return _unpivot_violation_counts(find_violations(warehouse).agg(*counts))


def compute_nightly_results(warehouse: Warehouse) -> DataFrame:
    """Compute point-in-time check results as of the end of each UTC day with ingested data."""

    def compute_check_deltas(
        check: Check, *columns: str, **extra_conditions: str
    ) -> DataFrame:
        conditions = {check.name: check.violation, **extra_conditions}
        indicators = {
            name: f"if({condition}, 1, 0)" for name, condition in conditions.items()
        }
        versions = warehouse.versions(check.table)
        dated_versions = versions.withColumn(
            "checked_at", period_end("ingested_at", DAY)
        )
        return compute_daily_deltas(
            dated_versions,
            check.table.key,
            "checked_at",
            ROW_ORDER,
            indicators,
            columns,
        )

    order_deltas = union_by_name(
        [
            compute_check_deltas(NEGATIVE_TOTAL, "order_id", cancelled=IS_CANCELLED),
            compute_check_deltas(MISSING_PAID_AT, "order_id", successes=IS_SUCCESSFUL),
        ]
    )
    all_deltas = [
        with_product_delta(
            order_deltas,
            "order_id",
            "checked_at",
            ("cancelled", "successes"),
            PAID_BUT_CANCELLED.name,
        ),
        compute_check_deltas(NEGATIVE_STOCK),
        compute_check_deltas(ZERO_QUANTITY_MOVEMENT),
    ]
    counts = compute_running_totals(
        union_by_name(all_deltas), "checked_at", [check.name for check in CHECKS]
    )
    return _unpivot_violation_counts(counts, "checked_at")


def _unpivot_violation_counts(counts: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot violation counts from one column per check into result rows."""
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.level).alias("check_level"),
            F.lit(check.severity).alias("severity"),
            F.expr(f"if({check.name} = 0, 'PASS', 'FAIL') AS status"),
            F.col(check.name).alias("failed_count"),
            F.lit(check.details).alias("details"),
        )
        for check in CHECKS
    ]
    return counts.select(*id_columns, F.inline(F.array(*result_structs)))


def run_checks(spark: SparkSession, warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Run the checks, append the results to the quality history, then log and return them."""
    load_id = new_load_id("run")
    results = evaluate_checks(warehouse).withColumn(
        "checked_at", timestamp_literal(datetime.now(timezone.utc))
    )
    QUALITY_RESULTS.append(results, output_dir, load_id)
    recorded = QUALITY_RESULTS.read(spark, output_dir, load_id).drop("checked_at")
    for name, status, count in recorded.select(
        "check_name", "status", "failed_count"
    ).collect():
        level = logging.INFO if status == "PASS" else logging.WARNING
        log.log(level, "%s: %s, %d violations", name, status, count)
    return recorded


def backfill(spark: SparkSession, warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write and return the nightly results, replacing any previous backfill."""
    QUALITY_RESULTS.append(compute_nightly_results(warehouse), output_dir, "backfill")
    return QUALITY_RESULTS.read(spark, output_dir, "backfill")


def summarize_by_status(recorded: DataFrame) -> DataFrame:
    return recorded.groupBy("status").agg(
        F.count("*").alias("result_count"),
        F.sum("failed_count").alias("failed_total"),
        F.max("checked_at").alias("latest_checked_at"),
    )


def latest_results(recorded: DataFrame, limit: int = 50) -> DataFrame:
    return get_top_n(recorded, limit, F.desc("checked_at"), "check_name")
