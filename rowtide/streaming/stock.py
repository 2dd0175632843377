"""Streaming views over inventory and stock movements."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.times import floor_div, to_millis
from rowtide.functions.totals import sum_counts
from rowtide.ingest.envelope import get_processed_changes, values
from rowtide.ingest.records import VERSION_INPUTS, version_rows
from rowtide.operators.frames import union_by_name
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import newest, oldest
from rowtide.operators.ordered import OrderedRows, running_max
from rowtide.plans import marts
from rowtide.schema import (
    CHANGE_ORDER,
    INTEGER,
    INVENTORY,
    LONG,
    POSITION_KEY,
    POSITION_COLUMNS,
    PRODUCTS,
    ROW_ORDER,
    SELLERS,
    STOCK_MOVEMENTS,
    TEXT,
    SourceTable,
)
from rowtide.session import map_concurrently
from rowtide.sinks.scratch import staged
from rowtide.sources.warehouse import Warehouse
from rowtide.streaming.views import RANK_COLUMNS, TableBackedView

_CHANGE_ORDER_STRUCT = f"struct({', '.join(CHANGE_ORDER)})"


class InventoryMart(TableBackedView):
    """Inventory mart that recomputes only the inventory rows a batch can affect.

    Step 0 of its tables holds the initial state, so batch `n` is step `n + 1`.
    """

    def __init__(self, spark: SparkSession, path: str, starting_state: Warehouse):
        super().__init__(spark, path)
        self.starting_state = starting_state
        foreign_keys = {INVENTORY: [PRODUCTS.key], PRODUCTS: [SELLERS.key], SELLERS: []}
        self.inputs = {
            table: self.table(
                table.name, table.stored_columns, table.key, searched=lookup_columns
            )
            for table, lookup_columns in foreign_keys.items()
        }
        columns = dict(marts.realtime_inventory(Warehouse.without_rows(spark)).dtypes)
        del columns["ingested_at"]
        self.mart = self.table("mart", columns, "inventory_id")

    def prepare(self) -> None:
        """Write the initial state, unless the mart is already initialized."""
        if self.mart.last_step() is not None:
            return

        def write_snapshot(table: SourceTable) -> DataFrame:
            self.inputs[table].write(
                0, self.starting_state.current(table, *table.stored_columns)
            )
            return self.inputs[table].after(0)

        snapshots = dict(
            zip(self.inputs, map_concurrently(self.spark, write_snapshot, self.inputs))
        )
        self.mart.write(
            0, marts.realtime_inventory(Warehouse.of_current_rows(snapshots))
        )

    def select(self, messages: DataFrame) -> DataFrame:
        return get_processed_changes(messages, *self.inputs).selectExpr(*VERSION_INPUTS)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        step = batch_id + 1

        def upsert_changes(table: SourceTable) -> DataFrame:
            changelog = self.inputs[table].merge(
                step, version_rows(changes, table), ROW_ORDER
            )
            return changelog.where("sign > 0").drop("sign")

        changed_stock, changed_products, changed_sellers = map_concurrently(
            self.spark, upsert_changes, self.inputs
        )
        inventory, products, sellers = self.inputs.values()
        seller_products = products.after(step, changed_sellers.select("seller_id"))

        # Stage each intermediate result so its size is known when the next join is planned.
        with (
            staged(
                union_by_name([changed_products, seller_products]).select("product_id")
            ) as product_ids,
            staged(
                union_by_name(
                    [changed_stock, inventory.after(step, product_ids)]
                ).distinct()
            ) as affected_stock,
            staged(
                products.after(step, affected_stock.select("product_id"))
            ) as affected_products,
        ):
            affected_sellers = sellers.after(
                step, affected_products.select("seller_id")
            )
            affected = {
                INVENTORY: affected_stock,
                PRODUCTS: affected_products,
                SELLERS: affected_sellers,
            }
            self.mart.write(
                step,
                marts.realtime_inventory(Warehouse.of_current_rows(affected)),
                replacing=self.mart.after(
                    step - 1, affected_stock.select("inventory_id")
                ),
            )

    def read(self) -> DataFrame:
        return self.mart.read()


class LowStockAlerts(TableBackedView):
    """One alert per transition of an inventory row's stock level to 'low' or 'out'.

    In-order changes need only the row's latest stored level. The history is read only when a
    change arrives late, to raise or retract alerts from that change onward.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = {
            **POSITION_COLUMNS,
            "inventory_id": TEXT,
            "product_id": TEXT,
            "version": LONG,
            "stock_level": TEXT,
            "quantity_on_hand": INTEGER,
            "low_stock_threshold": INTEGER,
        }
        self.levels = self.table("levels", columns, "inventory_id", *POSITION_KEY)
        self.latest = self.table("latest", columns, "inventory_id")
        self.alerts = self.table("alerts", columns, "inventory_id", *POSITION_KEY)

    def select(self, messages: DataFrame) -> DataFrame:
        level_expr = f"""CASE WHEN is_deleted != 0 THEN 'ok' WHEN {marts.IS_OUT_OF_STOCK} THEN 'out'
            WHEN {marts.IS_LOW_STOCK} THEN 'low' ELSE 'ok' END"""
        inventory_exprs = values(
            "inventory_id", "product_id", "quantity_on_hand", "low_stock_threshold"
        )
        return (
            get_processed_changes(messages, INVENTORY)
            .selectExpr(*inventory_exprs, "is_deleted", *CHANGE_ORDER)
            .withColumn("stock_level", F.expr(level_expr))
            .selectExpr(*self.levels.columns)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.levels.write(batch_id, changes.distinct())
        changed_keys = changes.select("inventory_id")
        earliest_changes = changes.groupBy("inventory_id").agg(
            F.expr(f"min({_CHANGE_ORDER_STRUCT}) AS horizon")
        )

        def with_replay_flag(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, earliest_changes, "inventory_id", how="inner"
            ).selectExpr(
                *self.levels.columns, f"{_CHANGE_ORDER_STRUCT} >= horizon AS reopened"
            )

        self.latest.merge(batch_id, changes, CHANGE_ORDER)
        previous_levels = self.latest.after(batch_id - 1, changed_keys)
        is_in_order = with_replay_flag(previous_levels).where("reopened").isEmpty()
        if is_in_order:
            history = with_replay_flag(union_by_name([previous_levels, changes]))
        else:
            history = with_replay_flag(
                self.levels.written_until(batch_id, changed_keys)
            )
        baseline_levels = newest(
            history.where("NOT reopened"), ["inventory_id"], CHANGE_ORDER
        )
        replayed = union_by_name(
            [baseline_levels, history.where("reopened").distinct()]
        )
        new_alerts = (
            OrderedRows.of(replayed, ["inventory_id"], CHANGE_ORDER)
            .over_earlier(
                previous=running_max(f"struct({_CHANGE_ORDER_STRUCT}, stock_level)")
            )
            .rows.where("reopened AND stock_level != 'ok'")
            .where("stock_level IS DISTINCT FROM previous.stock_level")
        )
        if is_in_order:
            self.alerts.write(batch_id, new_alerts)
        else:
            stale_alerts = with_replay_flag(
                self.alerts.after(batch_id - 1, changed_keys)
            ).where("reopened")
            self.alerts.write(batch_id, new_alerts, replacing=stale_alerts)

    def read(self) -> DataFrame:
        return self.alerts.read()


class SaleBursts(TableBackedView):
    """Sessions of at least two sales of a product, with consecutive sales less than `gap` apart.

    Single-sale sessions are stored too, since a later sale can extend or merge them. New sales are
    merged into the stored sessions. A product's sessions are rebuilt from its sales only when a
    sale is retracted because an earlier insert of the same movement arrives late.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, path)
        self.gap_ms = to_millis(gap)
        movement_columns = {
            "movement_id": TEXT,
            "product_id": TEXT,
            "movement_type": TEXT,
        }
        self.inserts = self.table(
            "inserts",
            {
                **movement_columns,
                "quantity_delta": INTEGER,
                "source_ts_ms": LONG,
                **RANK_COLUMNS,
            },
            "movement_id",
        )
        metric_columns = dict.fromkeys(
            ["started_ms", "ended_ms", "sale_count", "units_sold"], LONG
        )
        self.runs = self.table(
            "runs", {"product_id": TEXT, **metric_columns}, "product_id", "started_ms"
        )

    def select(self, messages: DataFrame) -> DataFrame:
        movement_exprs = values(
            "movement_id", "product_id", "movement_type", "quantity_delta"
        )
        return (
            get_processed_changes(messages, STOCK_MOVEMENTS)
            .where("op = 'c' AND source_ts_ms > 0")
            .selectExpr(*movement_exprs, "source_ts_ms", *CHANGE_ORDER)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        is_sale = "movement_type = 'SALE' AND product_id IS NOT NULL"
        changelog = self.inserts.merge(batch_id, changes, CHANGE_ORDER, oldest).where(
            is_sale
        )
        products_to_rebuild = (
            changelog.where("sign < 0").select("product_id").distinct()
        )

        existing = self.runs.after(batch_id - 1, changelog.select("product_id"))
        extended = union_by_name([existing, self._short_runs(changelog)]).join(
            products_to_rebuild, "product_id", "left_anti"
        )
        rebuilt = self._short_runs(
            self.inserts.after(batch_id, products_to_rebuild).where(is_sale)
        )
        self.runs.write(
            batch_id,
            self._chained(union_by_name([extended, rebuilt])),
            replacing=existing,
        )

    def _short_runs(self, sales: DataFrame) -> DataFrame:
        """Pre-aggregate sales into tumbling windows of length `gap`. Sales in one window always
        share a session, and this bounds the rows per product per day regardless of sales volume.
        """
        return (
            sales.groupBy(
                "product_id", floor_div("source_ts_ms", self.gap_ms).alias("cell")
            )
            .agg(
                F.min("source_ts_ms").alias("started_ms"),
                F.max("source_ts_ms").alias("ended_ms"),
                F.count("*").alias("sale_count"),
                (-sum_counts("quantity_delta")).alias("units_sold"),
            )
            .drop("cell")
        )

    def _chained(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are less than `gap` apart."""
        window = Window.partitionBy("product_id").orderBy("started_ms", "ended_ms")
        max_previous_end = F.max("ended_ms").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_pause", F.col("started_ms") - max_previous_end >= self.gap_ms
            )
            .withColumn("pauses", F.count_if("after_pause").over(window))
            .groupBy("product_id", "pauses")
            .agg(
                F.min("started_ms").alias("started_ms"),
                F.max("ended_ms").alias("ended_ms"),
                F.sum("sale_count").alias("sale_count"),
                F.sum("units_sold").alias("units_sold"),
            )
        )

    def read(self) -> DataFrame:
        bursts = self.runs.read().where("sale_count >= 2")
        return bursts.selectExpr(
            "product_id",
            "timestamp_millis(started_ms) AS started_at",
            "timestamp_millis(ended_ms) AS ended_at",
            "sale_count",
            "units_sold",
        )
