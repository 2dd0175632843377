"""Incremental maintenance of the corrected seller mart.

Changes propagate through three tables: payments and refunds, then orders, then sellers. Each emits
only the deltas of its changed rows, so a large seller's unchanged orders are never rescanned. The
initial load runs the same computation with the whole warehouse as its change set.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, time
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import WEEK, in_range, utc_date
from rowtide.functions.totals import MONEY_TOTAL
from rowtide.ingest.envelope import get_processed_changes
from rowtide.ingest.records import VERSION_INPUTS, version_rows
from rowtide.operators.frames import union_by_name
from rowtide.plans.marts import (
    IS_CANCELLED,
    IS_NOT_CANCELLED,
    PAID_AMOUNT,
    REFUNDED_AMOUNT,
    SELLER_METRICS,
)
from rowtide.schema import (
    INTEGER,
    LONG,
    MONEY,
    ORDERS,
    PAYMENTS,
    REFUNDS,
    ROW_ORDER,
    SELLERS,
    TEXT,
    TIME,
    SourceTable,
)
from rowtide.sinks import folders
from rowtide.sinks.scratch import staged
from rowtide.sinks.upserts import UpsertTable
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, ROW_KEY, Warehouse
from rowtide.streaming.views import RANK_COLUMNS

_VERSION_METADATA_COLUMNS = {"is_deleted": INTEGER, **RANK_COLUMNS, "ingested_at": TIME}
_TRANSFER_COLUMNS = {
    **dict.fromkeys([*ROW_KEY, "order_id"], TEXT),
    **dict.fromkeys(["paid", "refunded"], MONEY),
    **_VERSION_METADATA_COLUMNS,
}
_ORDER_COLUMNS = {
    **dict.fromkeys(["order_id", "seller_id", "order_status"], TEXT),
    **dict.fromkeys(["paid", "refunded"], MONEY_TOTAL),
    **_VERSION_METADATA_COLUMNS,
}
_SELLER_COLUMNS = {
    **dict.fromkeys(["seller_id", "seller_name"], TEXT),
    **dict.fromkeys(["total_orders", "cancelled_orders"], LONG),
    **dict.fromkeys(["gross_revenue", "refund_amount"], MONEY_TOTAL),
    **_VERSION_METADATA_COLUMNS,
}


class SellerMart:
    """Seller mart that retains totals for missing or deleted orders and sellers in case they (re)appear."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.record = f"{path}/applied"
        self.transfers = UpsertTable(
            spark, f"{path}/transfers", _TRANSFER_COLUMNS, ROW_KEY_ID_FIRST
        )
        self.orders = UpsertTable(spark, f"{path}/orders", _ORDER_COLUMNS, ["order_id"])
        self.sellers = UpsertTable(
            spark, f"{path}/sellers", _SELLER_COLUMNS, ["seller_id"]
        )

    def applied(self) -> list[str]:
        """Return the names of the increments applied so far, in order. The first is 'start'."""
        markers = folders.list_folder(self.spark, self.record)
        return [unquote(marker.partition("-")[2]) for marker in markers]

    def start(self, warehouse: Warehouse) -> None:
        """Run the initial load from a warehouse, unless the mart is already initialized."""
        if not self.applied():
            self._advance("start", warehouse.versions)

    def apply(self, name: str, messages: DataFrame) -> None:
        """Apply an increment of messages, unless one with the same name was already applied."""
        if name in self.applied():
            return
        with staged(_select_relevant_changes(messages)) as decoded:
            self._advance(name, partial(version_rows, decoded))

    def apply_weekly(self, messages: DataFrame) -> None:
        """Apply one increment per UTC week of arrival, reapplying weeks that have new messages.

        Pending weeks are decoded in a single pass and staged with one partition per week.
        """
        weekly_counts = (
            messages.groupBy(_truncate_to_week("arrived_at")).count().collect()
        )
        applied = self.applied()
        increment_names = {
            week: f"week-{week}-of-{count}-messages" for week, count in weekly_counts
        }
        pending_weeks = sorted(
            week for week, name in increment_names.items() if name not in applied
        )
        if not pending_weeks:
            return
        first, last = (
            datetime.combine(week, time())
            for week in (pending_weeks[0], pending_weeks[-1])
        )
        is_pending = in_range("arrived_at", first, last + WEEK) & _truncate_to_week(
            "arrived_at"
        ).isin(pending_weeks)
        changes = _select_relevant_changes(messages.where(is_pending)).withColumn(
            "week", _truncate_to_week("ingested_at")
        )
        with staged(changes, partition_by="week") as decoded:
            for week in pending_weeks:
                week_changes = decoded.where(F.col("week") == week)
                self._advance(
                    increment_names[week], partial(version_rows, week_changes)
                )

    def read(self) -> DataFrame:
        """Return the mart, with one row per non-deleted seller."""
        return _to_serving_rows(self.sellers.after(len(self.applied()) - 1))

    def with_change_since_start(self) -> DataFrame:
        initial_revenue = _to_serving_rows(self.sellers.after(0)).selectExpr(
            "seller_id", "net_revenue AS at_start"
        )
        return (
            self.read()
            .join(initial_revenue, "seller_id", "left")
            .withColumn(
                "net_revenue_change", F.expr("net_revenue - coalesce(at_start, 0)")
            )
            .drop("at_start")
        )

    def _advance(
        self, name: str, get_versions: Callable[[SourceTable], DataFrame]
    ) -> None:
        step = len(self.applied())
        amount_exprs = {
            PAYMENTS: f"{PAID_AMOUNT} AS paid",
            REFUNDS: f"{REFUNDED_AMOUNT} AS refunded",
        }
        transfers = Warehouse(get_versions).stacked(
            amount_exprs,
            lambda table: ["order_id", amount_exprs[table], *_VERSION_METADATA_COLUMNS],
        )
        order_deltas = (
            self.transfers.merge(step, transfers, ROW_ORDER)
            .where("is_deleted = 0 AND order_id IS NOT NULL")
            .selectExpr(
                "order_id", "sign * paid AS paid", "sign * refunded AS refunded"
            )
        )
        orders = union_by_name([get_versions(ORDERS), order_deltas])
        seller_deltas = (
            self.orders.merge(step, orders, ROW_ORDER, add=["paid", "refunded"])
            .where("is_deleted = 0 AND seller_id IS NOT NULL")
            .selectExpr(
                "seller_id",
                f"if({IS_NOT_CANCELLED}, sign, 0) AS total_orders",
                f"if({IS_CANCELLED}, sign, 0) AS cancelled_orders",
                f"if({IS_NOT_CANCELLED}, sign * paid, 0) AS gross_revenue",
                "sign * refunded AS refund_amount",
            )
        )
        sellers = union_by_name([get_versions(SELLERS), seller_deltas])
        self.sellers.merge(step, sellers, ROW_ORDER, add=SELLER_METRICS)
        # Write the commit marker last. Without it, the next increment overwrites this step.
        marker_path = (
            f"{folders.get_numbered_path(self.record, step)}-{quote(name, safe='')}"
        )
        folders.touch(self.spark, marker_path)


def _select_relevant_changes(messages: DataFrame) -> DataFrame:
    return get_processed_changes(
        messages, SELLERS, ORDERS, PAYMENTS, REFUNDS
    ).selectExpr(*VERSION_INPUTS)


def _truncate_to_week(timestamp_col: str) -> Column:
    return F.trunc(utc_date(timestamp_col), "week")


def _to_serving_rows(sellers: DataFrame) -> DataFrame:
    return sellers.where("is_deleted = 0").selectExpr(
        "seller_id",
        "seller_name",
        *SELLER_METRICS,
        "gross_revenue - refund_amount AS net_revenue",
    )
