"""State intervals (spells): periods during which a key's state does not change.

A key's history is its ordered versions, deduplicated to the last row written per version. All
timestamps are commit times, so late arrival and duplicate delivery do not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, floor_div, to_millis, source_ms, source_time
from rowtide.operators.joins import semi_join
from rowtide.operators.ordered import OrderedRows, running_max, running_min, running_sum
from rowtide.plans.marts import IS_LOW_STOCK
from rowtide.schema import (
    INVENTORY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    ROW_ORDER,
    SHIPMENTS,
    TABLES,
    SourceTable,
)
from rowtide.sources.warehouse import (
    ROW_KEY_ID_FIRST,
    ROW_KEY,
    Warehouse,
    deduplicate_versions,
)

STATUS_COLUMNS = {
    ORDERS: "order_status",
    PAYMENTS: "payment_status",
    SHIPMENTS: "shipment_status",
    REFUNDS: "refund_status",
}


def find_state_changes(history: OrderedRows) -> OrderedRows:
    """Return each key's first row and every row whose `state` differs from the `previous` row."""
    with_previous = history.over_earlier(previous=running_max("struct(version, state)"))
    return with_previous.where(
        "previous IS NULL OR state IS DISTINCT FROM previous.state"
    )


def build_state_intervals(history: OrderedRows) -> DataFrame:
    """Return each interval's first row, with the `next` interval's version and state, if any."""
    return (
        find_state_changes(history)
        .over_later(next=running_min("struct(version, state)"))
        .rows
    )


def _order_by_version(versions: DataFrame, keys: Sequence[str]) -> OrderedRows:
    return OrderedRows.of_table(
        versions, keys, ["version"], lambda df: deduplicate_versions(df, keys)
    )


def _get_history(
    warehouse: Warehouse, table: SourceTable, *expressions: str
) -> OrderedRows:
    versions = warehouse.versions(table).selectExpr(table.key, *ROW_ORDER, *expressions)
    return _order_by_version(versions, [table.key])


def _get_status_history(
    warehouse: Warehouse, table: SourceTable, *columns: str
) -> OrderedRows:
    state = f"if(is_deleted != 0, '(deleted)', {STATUS_COLUMNS[table]}) AS state"
    return _get_history(warehouse, table, state, *columns)


def get_payment_transitions(warehouse: Warehouse) -> DataFrame:
    """Return payment status transitions, including deletes, with time spent in the prior status."""
    history = _get_status_history(warehouse, PAYMENTS, "order_id", "amount")
    transitions = find_state_changes(history).over_earlier(
        previous_start=running_max("version")
    )
    return transitions.rows.select(
        "payment_id",
        "version",
        "order_id",
        "amount",
        F.col("previous.state").alias("from_status"),
        F.col("state").alias("to_status"),
        source_time("version").alias("changed_at"),
        (source_ms("version") - source_ms("previous_start")).alias("ms_in_previous"),
    )


def order_status_durations(warehouse: Warehouse) -> DataFrame:
    """Compute transition counts and duration statistics for each pair of order statuses.

    Percentiles are exact and use cumulative counts to avoid collecting each group's values.
    """
    transition_key = ["from_status", "to_status"]
    histogram = (
        build_state_intervals(_get_status_history(warehouse, ORDERS))
        .where("next IS NOT NULL")
        .groupBy(
            F.col("state").alias("from_status"),
            F.col("next.state").alias("to_status"),
            (source_ms("next.version") - source_ms("version")).alias("ms"),
        )
        .count()
    )
    cumulative_counts = (
        OrderedRows.of(histogram, transition_key, ["ms"])
        .over_earlier(faster=running_sum("count"))
        .over_later(slower=running_sum("count"))
        .rows.selectExpr(
            "*",
            "coalesce(faster, 0) + count AS within",
            "coalesce(slower, 0) AS beyond",
        )
    )

    def percentile_sql(percent: int) -> str:
        return f"min(if(100 * within >= {percent} * (within + beyond), ms, NULL))"

    return cumulative_counts.groupBy(*transition_key).agg(
        F.sum("count").alias("transition_count"),
        F.expr(
            "CAST(sum(CAST(ms AS decimal(38,0)) * count) AS double) / sum(count) AS mean_ms"
        ),
        F.expr(f"{percentile_sql(50)} AS median_ms"),
        F.expr(f"{percentile_sql(95)} AS p95_ms"),
        F.max("ms").alias("max_ms"),
    )


def build_product_scd2(warehouse: Warehouse) -> DataFrame:
    """Build the SCD Type 2 product dimension, with one row per interval of unchanged attributes."""
    attributes = "struct(seller_id, sku, product_name, category, price, status)"
    history = _get_history(
        warehouse, PRODUCTS, f"if({PRODUCTS.gone}, NULL, {attributes}) AS state"
    )
    return (
        build_state_intervals(history)
        .where("state IS NOT NULL")
        .select(
            "product_id",
            "version",
            "state.*",
            source_time("version").alias("valid_from"),
            source_time("next.version").alias("valid_to"),
            F.isnull("next").alias("is_current"),
        )
    )


def count_states_missed_by_refresh(
    warehouse: Warehouse, refresh_interval: timedelta = HOUR
) -> DataFrame:
    """Count intervals that start and end between consecutive refreshes, by table and status."""

    def get_columns(table: SourceTable) -> list[str]:
        status = f"struct({STATUS_COLUMNS[table]} AS status)"
        return [*ROW_ORDER, f"if(is_deleted = 0, {status}, NULL) AS state"]

    history = _order_by_version(
        warehouse.stacked(STATUS_COLUMNS, get_columns), ROW_KEY_ID_FIRST
    )
    refresh_before_start, refresh_before_end = (
        floor_div(source_ms(version) - 1, to_millis(refresh_interval))
        for version in ("version", "next.version")
    )
    return (
        build_state_intervals(history)
        .where("state IS NOT NULL")
        .groupBy("source_table", "state.status")
        .agg(
            F.count("*").alias("spell_count"),
            F.count_if(refresh_before_start == refresh_before_end).alias(
                "missed_count"
            ),
        )
        .selectExpr("*", "missed_count / spell_count AS missed_share")
    )


def find_low_stock_episodes(warehouse: Warehouse) -> DataFrame:
    """Find runs of consecutive versions in which an inventory row is at or below its threshold."""
    history = _get_history(
        warehouse,
        INVENTORY,
        "product_id",
        "quantity_on_hand",
        f"(is_deleted = 0 AND {IS_LOW_STOCK}) IS TRUE AS is_low",
    )
    # Gaps and islands: rows with the same `last_healthy` are one episode plus the row that ends it.
    return (
        history.over_earlier(last_healthy=running_max("if(is_low, NULL, version)"))
        .rows.groupBy("inventory_id", "last_healthy")
        .agg(
            F.expr("min(struct(version, product_id)) FILTER (WHERE is_low) AS start"),
            F.expr("min(version) FILTER (WHERE NOT is_low) AS end_version"),
            F.expr("min(quantity_on_hand) FILTER (WHERE is_low) AS min_quantity"),
            F.expr("count_if(is_low) AS version_count"),
            F.expr("bool_or(is_low AND quantity_on_hand = 0) AS ran_out"),
        )
        .where("version_count > 0")
        .select(
            "inventory_id",
            F.col("start.version").alias("start_version"),
            "start.product_id",
            source_time("start.version").alias("started_at"),
            source_time("end_version").alias("ended_at"),
            "min_quantity",
            "version_count",
            "ran_out",
        )
    )


def summarize_deletions(warehouse: Warehouse) -> DataFrame:
    """Return the current state, first deletion time and restore count of every key ever deleted."""

    def get_columns(table: SourceTable) -> list[str]:
        return [*ROW_ORDER, "is_deleted", f"{table.gone} AS gone"]

    versions = warehouse.stacked(TABLES, get_columns)
    history = deduplicate_versions(
        semi_join(versions, versions.where("gone").select(*ROW_KEY_ID_FIRST)),
        ROW_KEY_ID_FIRST,
    )
    return (
        OrderedRows.of(history, ROW_KEY_ID_FIRST, ["version"])
        .over_earlier(previous=running_max("struct(version, gone)"))
        .rows.where("gone OR previous.gone")
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("max(struct(version, is_deleted, gone)) AS last"),
            F.min("version").alias("first_version"),
            F.expr("count_if(NOT gone) AS times_restored"),
        )
        .select(
            *ROW_KEY,
            F.expr(
                """CASE WHEN last.is_deleted != 0 THEN 'physical' WHEN last.gone THEN 'soft'
                    ELSE 'restored' END AS state"""
            ),
            source_time("first_version").alias("first_deleted_at"),
            "times_restored",
        )
    )
