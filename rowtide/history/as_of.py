"""Point-in-time (as-of) queries over the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import (
    OFFSETS_PER_MILLISECOND,
    timestamp_literal,
    to_millis,
    since_epoch,
    source_time,
    utc_date,
)
from rowtide.functions.totals import MONEY_TOTAL
from rowtide.operators.frames import union_by_name
from rowtide.operators.ordered import OrderedRows, running_max, running_min, running_sum
from rowtide.operators.timeline import (
    compute_daily_deltas,
    compute_running_totals,
    with_product_delta,
)
from rowtide.plans import marts
from rowtide.schema import (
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
from rowtide.sources.warehouse import Warehouse

_EXECUTIVE_METRICS = (
    "total_orders",
    "cancelled_orders",
    "successful_payments",
    "gmv",
    "refund_amount",
    "active_sellers",
)


def get_orders_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return orders as committed at `as_of`, with the status the warehouse showed at that time."""
    is_committed = (
        F.col("version") < (to_millis(since_epoch(as_of)) + 1) * OFFSETS_PER_MILLISECOND
    )
    is_ingested = F.col("ingested_at") <= timestamp_literal(as_of)
    fields = [*ROW_ORDER, F.expr(f"NOT {ORDERS.gone} AS visible"), "order_status"]
    return (
        warehouse.versions(ORDERS)
        .where(is_committed | is_ingested)
        .groupBy("order_id")
        .agg(
            F.max(
                F.when(is_committed, F.struct(*fields, "seller_id", "order_total"))
            ).alias("actual"),
            F.max(F.when(is_ingested, F.struct(*fields))).alias("known"),
        )
        .where("actual.visible")
        .selectExpr(
            "order_id",
            "actual.seller_id",
            "actual.order_status",
            "actual.order_total",
            "actual.version",
            "if(known.visible, known.order_status, NULL) AS known_status",
            "known.version IS DISTINCT FROM actual.version AS was_stale",
        )
    )


def executive_overview_by_day(warehouse: Warehouse) -> DataFrame:
    """Return end-of-day executive metrics for each UTC day with a committed change."""

    def compute_deltas(table: SourceTable, *columns: str, **metrics: str) -> DataFrame:
        commit_date = utc_date(source_time("version"))
        versions = warehouse.versions(table).withColumn("as_of_date", commit_date)
        live_metrics = {
            name: f"if(is_deleted = 0, {expr}, NULL)" for name, expr in metrics.items()
        }
        return compute_daily_deltas(
            versions, table.key, "as_of_date", ROW_ORDER, live_metrics, columns
        )

    def indicator_sql(condition: str) -> str:
        return f"if({condition}, 1, 0)"

    orders = compute_deltas(
        ORDERS,
        "order_id",
        total_orders="1",
        cancelled_orders=indicator_sql(marts.IS_CANCELLED),
        standing=indicator_sql(marts.IS_NOT_CANCELLED),
    )
    payments = compute_deltas(
        PAYMENTS,
        "order_id",
        successful_payments=indicator_sql(marts.IS_SUCCESSFUL),
        paid=f"CAST({marts.PAID_AMOUNT} AS {MONEY_TOTAL})",
    )
    all_deltas = [
        with_product_delta(
            union_by_name([orders, payments]),
            "order_id",
            "as_of_date",
            ("standing", "paid"),
            "gmv",
        ),
        compute_deltas(
            REFUNDS, refund_amount=f"CAST({marts.REFUNDED_AMOUNT} AS {MONEY_TOTAL})"
        ),
        compute_deltas(SELLERS, active_sellers=indicator_sql(marts.IS_ACTIVE_SELLER)),
    ]
    return compute_running_totals(
        union_by_name(all_deltas), "as_of_date", _EXECUTIVE_METRICS
    )


def get_prices_at_sale(warehouse: Warehouse) -> DataFrame:
    """Return each live order line with its product's price and category at the time of sale.

    This as-of join unions order lines with product versions, sorts them by time per product, and
    takes the latest version preceding each line. This avoids the fan-out of joining each line to
    every version of its product.
    """
    line_columns = ("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    order_lines = warehouse.live(
        ORDER_ITEMS, *line_columns, "created_at"
    ).withColumnRenamed("created_at", "time")
    product_versions = warehouse.history(
        PRODUCTS, "is_deleted", "price", "category"
    ).select(
        "product_id",
        source_time("version").alias("time"),
        F.struct("version", "is_deleted", "price", "category").alias("listing"),
    )
    # Nulls sort first: a line with a null timestamp precedes all product versions, and a version
    # (null `order_item_id`) precedes lines with the same timestamp.
    sort_keys = ["time", "order_item_id", "listing.version"]
    return (
        OrderedRows.of(
            union_by_name([order_lines, product_versions]), ["product_id"], sort_keys
        )
        .over_earlier(latest=running_max("listing"))
        .rows.where("order_item_id IS NOT NULL")
        .withColumn("listed", F.expr("if(latest.is_deleted = 0, latest, NULL)"))
        .selectExpr(
            *line_columns,
            "listed.price AS list_price",
            "listed.category",
            "listed.version AS product_version",
            f"CAST((listed.price - unit_price) * quantity AS {MONEY_TOTAL}) AS discount_amount",
        )
    )


def compute_running_stock(warehouse: Warehouse) -> DataFrame:
    """Return each stock movement with its product's running ledger and zero-floored balances.

    The floored balance needs no row-by-row loop: the cumulative oversold quantity equals the
    largest deficit the ledger balance has reached so far.
    """
    columns = ("movement_id", "product_id", "created_at", "quantity_delta")
    movements = warehouse.live(STOCK_MOVEMENTS, *columns)
    nulls_last_sort_keys = ["created_at IS NULL", "created_at", "movement_id"]
    return (
        OrderedRows.of(movements, ["product_id"], nulls_last_sort_keys)
        .over_earlier(opening=running_sum("quantity_delta"))
        .with_column(
            "ledger_balance", "coalesce(opening, 0) + coalesce(quantity_delta, 0)"
        )
        .over_earlier(trough=running_min("ledger_balance"))
        .rows.selectExpr(
            *columns,
            "ledger_balance",
            "ledger_balance - least(ledger_balance, trough, 0) AS floored_balance",
            "greatest(least(trough, 0) - ledger_balance, 0) AS oversold_units",
        )
    )
