"""Streaming views of orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions.times import to_millis
from rowtide.functions.totals import MONEY_TOTAL
from rowtide.ingest.envelope import get_processed_changes, values
from rowtide.operators.frames import union_by_name
from rowtide.operators.joins import lookup_join, semi_join
from rowtide.operators.latest import newest, oldest
from rowtide.plans.marts import IS_SUCCESSFUL
from rowtide.schema import (
    CHANGE_ORDER,
    INTEGER,
    LONG,
    MONEY,
    ORDERS,
    PAYMENTS,
    TEXT,
    TIME,
)
from rowtide.sinks.scratch import cached
from rowtide.streaming.views import RANK_COLUMNS, StreamingView, TableBackedView


class CurrentOrders(StreamingView):
    """The latest state of each order. Deleted orders are retained and flagged with `is_deleted`.

    Spark's state store tracks the latest change, and each batch writes only the affected orders.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        columns = {**ORDERS.columns, "is_deleted": INTEGER, "version": LONG}
        self.orders = self.table("orders", columns, "order_id")

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        changes_df = get_processed_changes(messages_df, ORDERS).selectExpr(
            *values(*ORDERS.columns), "is_deleted", *CHANGE_ORDER
        )
        latest_df = newest(
            changes_df, ["order_id"], CHANGE_ORDER, list(self.orders.columns)
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.orders.write(batch_id, batch_df)
        )

    def read(self) -> DataFrame:
        return self.orders.read()


class OrderRates(TableBackedView):
    """Count and value of new orders in sliding windows over commit time.

    An order is counted at its earliest insert. If an earlier insert arrives late, the order is
    reassigned to that insert's windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        length: str = "15 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, output_dir)
        self.length, self.slide = length, slide
        self.placements = self.table(
            "placements",
            {
                "order_id": TEXT,
                "source_ts_ms": LONG,
                "order_total": MONEY,
                **RANK_COLUMNS,
            },
            "order_id",
        )
        self.periods = self.table(
            "periods",
            {
                "window_start": TIME,
                "window_end": TIME,
                "order_count": LONG,
                "order_amount": MONEY_TOTAL,
            },
            "window_start",
        )

    def select(self, messages_df: DataFrame) -> DataFrame:
        return (
            get_processed_changes(messages_df, ORDERS)
            .where("op = 'c' AND source_ts_ms > 0")
            .selectExpr(
                *values("order_id", "order_total"), "source_ts_ms", *CHANGE_ORDER
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changelog_df = self.placements.merge(batch_id, batch_df, CHANGE_ORDER, oldest)
        window = F.window(F.timestamp_millis("source_ts_ms"), self.length, self.slide)
        delta_df = changelog_df.select(window, "sign", "order_total").selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "sign AS order_count",
            "sign * order_total AS order_amount",
        )
        self.periods.merge(
            batch_id, delta_df, order=[], add=["order_count", "order_amount"]
        )

    def read(self) -> DataFrame:
        return self.periods.read().where("order_count > 0")


class PaymentMatches(TableBackedView):
    """Tracks whether each order was 'paid' in time, has 'timed_out' or is still 'waiting'.

    Timeouts use event time (the latest order or payment commit seen) instead of processing time,
    so replays are deterministic. A late-arriving payment can still change 'timed_out' to 'paid'.

    Waiting orders are also stored separately, so timeout checks never scan paid or expired orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        timeout: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, output_dir)
        self.deadline = f"placed_ms + {to_millis(timeout)}"
        self.clock = self.table(
            "clock", {"source_table": TEXT, "source_ts_ms": LONG}, "source_table"
        )
        self.successes = self.table(
            "successes", {"order_id": TEXT, "paid_ms": LONG}, "order_id", "paid_ms"
        )
        self.waiting = self.table(
            "waiting", {"order_id": TEXT, "placed_ms": LONG}, "order_id"
        )
        self.outcomes = self.table(
            "outcomes",
            {"order_id": TEXT, "placed_ms": LONG, "paid_ms": LONG, "outcome": TEXT},
            "order_id",
        )

    def select(self, messages_df: DataFrame) -> DataFrame:
        return (
            get_processed_changes(messages_df, ORDERS, PAYMENTS)
            .where("source_ts_ms > 0")
            .selectExpr(
                "source_table",
                "op",
                "source_ts_ms",
                *values("order_id", "payment_status"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_orders_df = batch_df.where(
            "source_table = 'orders' AND op = 'c'"
        ).selectExpr("order_id", "source_ts_ms AS placed_ms")
        successful_payments_df = (
            batch_df.where(
                f"source_table = 'payments' AND op != 'd' AND {IS_SUCCESSFUL}"
            )
            .selectExpr("order_id", "source_ts_ms AS paid_ms")
            .dropna()
        )
        self.successes.write(batch_id, successful_payments_df.distinct())
        self.clock.merge(batch_id, batch_df, ["source_ts_ms"])
        max_event_ms = (
            self.clock.after(batch_id).agg(F.max("source_ts_ms")).first()[0] or 0
        )
        affected_ids_df = union_by_name([new_orders_df, successful_payments_df]).select(
            "order_id"
        )
        with cached(
            self._judge(batch_id, new_orders_df, affected_ids_df, max_event_ms)
        ) as outcomes_df:
            replaced_df = semi_join(
                self.waiting.after(batch_id - 1), outcomes_df.select("order_id")
            )
            self.waiting.write(
                batch_id,
                outcomes_df.where("outcome = 'waiting'"),
                replacing=replaced_df,
            )
            self.outcomes.write(batch_id, outcomes_df)

    def _judge(
        self,
        batch_id: int,
        new_orders_df: DataFrame,
        affected_ids_df: DataFrame,
        max_event_ms: int,
    ) -> DataFrame:
        """Compute outcomes for the affected orders and for waiting orders past their deadline."""
        is_overdue = f"{self.deadline} < {max_event_ms}"
        expired_df = self.waiting.after(batch_id - 1).where(is_overdue)
        orders_df = (
            union_by_name(
                [
                    new_orders_df,
                    self.outcomes.after(batch_id - 1, affected_ids_df),
                    expired_df,
                ]
            )
            .groupBy("order_id")
            .agg(F.min("placed_ms").alias("placed_ms"))
        )
        successful_payments_df = self.successes.written_until(batch_id, affected_ids_df)
        paid_df = (
            lookup_join(successful_payments_df, orders_df, "order_id", how="inner")
            .where(f"paid_ms BETWEEN placed_ms AND {self.deadline}")
            .groupBy("order_id")
            .agg(F.min("paid_ms").alias("paid_ms"))
        )
        return orders_df.join(paid_df, "order_id", "left").selectExpr(
            "*",
            f"""CASE WHEN paid_ms IS NOT NULL THEN 'paid' WHEN {is_overdue} THEN 'timed_out'
                ELSE 'waiting' END AS outcome""",
        )

    def read(self) -> DataFrame:
        return self.outcomes.read().selectExpr(
            "order_id",
            "timestamp_millis(placed_ms) AS placed_at",
            "timestamp_millis(paid_ms) AS paid_at",
            "outcome",
        )
