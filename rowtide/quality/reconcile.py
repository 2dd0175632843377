"""Reconciliation checks: source vs. warehouse, orders vs. payments, and inventory vs. ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import source_time
from rowtide.functions.totals import sum_counts, sum_money
from rowtide.ingest.envelope import IS_EVENT, parse_messages
from rowtide.operators.frames import union_by_name
from rowtide.operators.latest import newest
from rowtide.plans.marts import REFUNDED_AMOUNT
from rowtide.schema import (
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    ROW_ORDER,
    SELLERS,
    STOCK_MOVEMENTS,
    SourceTable,
)
from rowtide.sinks.scratch import materialized
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, ROW_KEY, Warehouse

# Tables whose snapshots include every row. Order-related snapshots only include open orders.
FULL_SNAPSHOT_TABLES = (CUSTOMERS, SELLERS, PRODUCTS, INVENTORY)

_SCOPES = {"all": "true", "not_soft_deleted": "deleted_at IS NULL"}


def compare_order_totals(extract_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compare source and warehouse order counts and totals, with and without soft deletes."""

    def aggregate_totals(orders_df: DataFrame, prefix: str) -> DataFrame:
        scope_aggs = [
            F.struct(
                F.lit(scope).alias("scope"),
                sum_counts(condition).alias(f"{prefix}_count"),
                sum_money(f"if({condition}, order_total, NULL)").alias(
                    f"{prefix}_total"
                ),
            )
            for scope, condition in _SCOPES.items()
        ]
        return orders_df.agg(F.array(*scope_aggs).alias("scopes")).select(
            F.inline("scopes")
        )

    warehouse_df = warehouse.live(ORDERS, "order_total", "deleted_at")
    return (
        aggregate_totals(extract_df, "source")
        .join(aggregate_totals(warehouse_df, "warehouse"), "scope")
        .selectExpr(
            "scope",
            "source_count",
            "warehouse_count",
            "source_total",
            "warehouse_total",
            "source_count - warehouse_count AS count_difference",
            "source_total - warehouse_total AS total_difference",
            "source_count = warehouse_count AND source_total = warehouse_total AS in_sync",
        )
    )


def find_order_differences(extract_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return orders that are missing from either side or differ, listing the changed columns."""
    compare_columns = sorted(name for name in ORDERS.columns if name != ORDERS.key)
    source_df = extract_df.select(
        "order_id", F.struct(*compare_columns).alias("source")
    )
    warehouse_df = warehouse.live(ORDERS).select(
        "order_id", F.struct(*compare_columns).alias("stored")
    )
    changed_columns_sql = ", ".join(
        f"if(source.{name} <=> stored.{name}, NULL, '{name}')"
        for name in compare_columns
    )
    return (
        source_df.join(warehouse_df, "order_id", "full")
        .where("source IS DISTINCT FROM stored")
        .selectExpr(
            "order_id",
            """CASE WHEN stored IS NULL THEN 'only_in_source'
                WHEN source IS NULL THEN 'only_in_warehouse' ELSE 'changed' END AS difference""",
            f"""if(source IS NULL OR stored IS NULL, NULL, concat_ws(',', {changed_columns_sql}))
                AS changed_columns""",
            "source.order_total AS source_total",
            "stored.order_total AS warehouse_total",
        )
    )


def find_missing_from_snapshot(
    messages_df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[SourceTable] = FULL_SNAPSHOT_TABLES,
) -> DataFrame:
    """Return live rows that predate a new snapshot of their table but appear in no message.

    A snapshot only upserts, so a row deleted during a CDC outage stays live indefinitely. Each
    returned row was either deleted that way or had its snapshot message lost. `tables` must only
    contain fully snapshotted tables. A malformed message still counts if its key can be parsed.
    """
    message_key_id_sql = "get_json_object(message_key, '$.' || key_column)"
    is_snapshot_read = f"{IS_EVENT} AND op = 'r' AND source_ts_ms > 0"
    seen_keys_df = materialized(
        parse_messages(messages_df, *tables)
        .where("message_value IS NOT NULL")
        .withColumn(
            "primary_key", F.expr(f"coalesce(image[key_column], {message_key_id_sql})")
        )
        .groupBy(*ROW_KEY_ID_FIRST)
        .agg(F.expr(f"min(source_ts_ms) FILTER (WHERE {is_snapshot_read}) AS read_ms"))
    )
    snapshot_times_df = seen_keys_df.groupBy("source_table").agg(
        F.timestamp_millis(F.min("read_ms")).alias("snapshot_at")
    )
    versions_df = warehouse.stacked(tables, lambda _: [*ROW_ORDER, "is_deleted"])
    unmatched_df = (
        newest(versions_df, ROW_KEY_ID_FIRST, ROW_ORDER)
        .where("is_deleted = 0")
        .join(seen_keys_df, list(ROW_KEY_ID_FIRST), "left_anti")
        .select(*ROW_KEY, "version", source_time("version").alias("last_changed_at"))
    )
    broadcast_times_df = F.broadcast(snapshot_times_df)  # Only one row per table.
    return unmatched_df.join(broadcast_times_df, "source_table").where(
        "last_changed_at < snapshot_at"
    )


def reconcile_order_amounts(warehouse: Warehouse) -> DataFrame:
    """Reconcile each visible order's total with its line items, payments and refunds."""
    amount_specs = {
        "items_total": (
            warehouse.live(ORDER_ITEMS, "order_id", "line_total"),
            "line_total",
        ),
        "collected_amount": (
            warehouse.live(PAYMENTS, "order_id", "payment_status", "amount"),
            "if(payment_status IN ('SUCCESS', 'REFUNDED'), amount, NULL)",
        ),
        "refunded_amount": (
            warehouse.live(REFUNDS, "order_id", "refund_status", "refund_amount"),
            REFUNDED_AMOUNT,
        ),
    }
    orders_df = warehouse.visible(ORDERS, "order_status", "order_total")
    for name, (df, amount_sql) in amount_specs.items():
        totals_df = df.groupBy("order_id").agg(sum_money(amount_sql).alias(name))
        orders_df = orders_df.join(totals_df, "order_id", "left")
    return orders_df.fillna(0, list(amount_specs)).selectExpr(
        "*",
        "items_total != order_total AS items_mismatch",
        "collected_amount != 0 AND collected_amount != order_total AS payment_mismatch",
        "refunded_amount > collected_amount AS over_refunded",
    )


def reconcile_stock_ledger(warehouse: Warehouse) -> DataFrame:
    """Reconcile each product's quantity on hand with the sum of its stock movements."""
    stock_dfs = [
        warehouse.live(INVENTORY, "product_id", "quantity_on_hand"),
        warehouse.live(STOCK_MOVEMENTS, "product_id", "quantity_delta"),
    ]
    return (
        union_by_name(stock_dfs)
        .groupBy("product_id")
        .agg(
            F.count("inventory_id").alias("inventory_rows"),
            sum_counts("quantity_on_hand").alias("on_hand"),
            F.count("movement_id").alias("movement_count"),
            sum_counts("quantity_delta").alias("ledger_quantity"),
        )
        .selectExpr(
            "*",
            "on_hand - ledger_quantity AS difference",
            "on_hand = ledger_quantity AS in_balance",
        )
    )
