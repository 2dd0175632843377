"""Data marts. Statuses are matched exactly, and amounts are summed without currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.totals import sum_counts, sum_money
from rowtide.operators.frames import union_by_name
from rowtide.operators.joins import lookup_join
from rowtide.schema import INVENTORY, ORDERS, PAYMENTS, PRODUCTS, REFUNDS, SELLERS
from rowtide.sources.warehouse import Warehouse

# Business definitions as SQL expressions over order, payment, refund, seller or inventory rows.
IS_CANCELLED = "order_status = 'CANCELLED'"
IS_NOT_CANCELLED = "order_status != 'CANCELLED'"
IS_SUCCESSFUL = "payment_status = 'SUCCESS'"
PAID_AMOUNT = f"if({IS_SUCCESSFUL}, amount, NULL)"
REFUNDED_AMOUNT = "if(refund_status = 'COMPLETED', refund_amount, NULL)"
IS_ACTIVE_SELLER = "status = 'ACTIVE' AND deleted_at IS NULL"
IS_LOW_STOCK = "quantity_on_hand <= low_stock_threshold"
IS_OUT_OF_STOCK = "quantity_on_hand = 0"

EXECUTIVE_INPUTS = (ORDERS, PAYMENTS, REFUNDS, SELLERS)
SELLER_METRICS = ("total_orders", "cancelled_orders", "gross_revenue", "refund_amount")


def realtime_inventory(warehouse: Warehouse) -> DataFrame:
    """Return live inventory rows enriched with product and seller details.

    Rows for deleted products are excluded. Rows with no matching product are kept with empty
    string attributes, so a late-arriving product does not hide its stock.
    """
    product_columns = ("seller_id", "sku", "product_name", "category")
    products = warehouse.current(
        PRODUCTS, *product_columns, "is_deleted", "deleted_at"
    ).selectExpr("product_id", *product_columns, f"{PRODUCTS.gone} AS product_gone")
    stock = warehouse.live(INVENTORY, *INVENTORY.columns, "ingested_at")
    enriched_stock = lookup_join(
        stock, products, "product_id", blank=product_columns
    ).where("product_gone IS NOT TRUE")
    sellers = warehouse.current(SELLERS, "seller_name")
    return lookup_join(
        enriched_stock, sellers, "seller_id", blank=["seller_name"]
    ).selectExpr(
        "inventory_id",
        "product_id",
        "seller_id",
        "seller_name",
        "sku",
        "product_name",
        "category",
        "quantity_on_hand",
        "reserved_quantity",
        "low_stock_threshold",
        f"{IS_LOW_STOCK} AS is_low_stock",
        f"{IS_OUT_OF_STOCK} AS is_out_of_stock",
        "updated_at",
        "ingested_at",
    )


def seller_performance(warehouse: Warehouse) -> DataFrame:
    """Compute seller metrics, reproducing the fan-out of joining orders to payments and refunds.

    This is the established definition: an order with two payments and two refunds counts four
    times, and a seller with no orders reports one. The fan-out is applied as a weight rather than
    materialized. See `seller_performance_corrected` for metrics without double counting.
    """
    payment_factor = "coalesce(payment_count, 1)"
    refund_factor = "coalesce(refund_count, 1)"
    return _compute_seller_metrics(
        warehouse, payment_factor, refund_factor, orders_if_none=1
    )


def seller_performance_corrected(warehouse: Warehouse) -> DataFrame:
    """Compute seller metrics, counting each order, payment and refund once."""
    return _compute_seller_metrics(warehouse, "1", "1", orders_if_none=0)


def _compute_seller_metrics(
    warehouse: Warehouse, payment_factor: str, refund_factor: str, orders_if_none: int
) -> DataFrame:
    refunds = (
        warehouse.live(REFUNDS, "order_id", "refund_status", "refund_amount")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("refund_count"),
            sum_money(REFUNDED_AMOUNT).alias("refunded"),
        )
    )
    weight = f"{payment_factor} * {refund_factor}"
    seller_totals = (
        warehouse.live(ORDERS, "seller_id", "order_status")
        .join(_aggregate_payments_by_order(warehouse), "order_id", "left")
        .join(refunds, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            sum_counts(f"if({IS_NOT_CANCELLED}, {weight}, 0)").alias("total_orders"),
            sum_counts(f"if({IS_CANCELLED}, {weight}, 0)").alias("cancelled_orders"),
            sum_money(f"if({IS_NOT_CANCELLED}, paid * {refund_factor}, 0)").alias(
                "gross_revenue"
            ),
            sum_money(f"refunded * {payment_factor}").alias("refund_amount"),
        )
    )
    return (
        warehouse.live(SELLERS, "seller_name")
        .join(seller_totals, "seller_id", "left")
        .selectExpr(
            "seller_id",
            "seller_name",
            f"coalesce(total_orders, {orders_if_none}) AS total_orders",
            *(f"coalesce({name}, 0) AS {name}" for name in SELLER_METRICS[1:]),
            "coalesce(gross_revenue - refund_amount, 0) AS net_revenue",
        )
    )


def _aggregate_payments_by_order(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.live(PAYMENTS, "order_id", "payment_status", "amount")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            sum_counts(IS_SUCCESSFUL).alias("success_count"),
            sum_money(PAID_AMOUNT).alias("paid"),
        )
    )


def payment_monitoring(warehouse: Warehouse) -> DataFrame:
    """Return the count, total amount and latest update time of live payments per status."""
    return (
        warehouse.live(PAYMENTS, "payment_status", "amount", "updated_at")
        .groupBy("payment_status")
        .agg(
            F.count("*").alias("payment_count"),
            sum_money("amount").alias("payment_amount"),
            F.max("updated_at").alias("latest_status_update"),
        )
    )


def executive_overview(warehouse: Warehouse) -> DataFrame:
    """Return the six executive KPIs as a single row, scanning each table once.

    Soft-deleted orders are included. `gmv` sums successful payments for non-cancelled orders.
    """
    orders = warehouse.live(ORDERS, "order_status").withColumn("is_order", F.lit(True))
    input_dfs = [
        orders.join(_aggregate_payments_by_order(warehouse), "order_id", "full"),
        warehouse.live(REFUNDS, "refund_status", "refund_amount"),
        warehouse.live(SELLERS, "status", "deleted_at"),
    ]
    return union_by_name(input_dfs).agg(
        sum_counts("is_order").alias("total_orders"),
        sum_counts(IS_CANCELLED).alias("cancelled_orders"),
        sum_counts("success_count").alias("successful_payments"),
        sum_money(f"if({IS_NOT_CANCELLED}, paid, NULL)").alias("gmv"),
        sum_money(REFUNDED_AMOUNT).alias("refund_amount"),
        sum_counts(IS_ACTIVE_SELLER).alias("active_sellers"),
    )
