"""Dashboard panel queries. Ties are broken by ID so that refreshes are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.totals import sum_counts, sum_money
from rowtide.operators.joins import lookup_join
from rowtide.operators.ranking import with_row_number, get_top_n
from rowtide.plans import marts
from rowtide.schema import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    STOCK_MOVEMENTS,
)
from rowtide.sinks.scratch import checkpoint_eagerly
from rowtide.sources.warehouse import Warehouse


def recent_orders(warehouse: Warehouse, limit: int = 20) -> DataFrame:
    orders = warehouse.visible(
        ORDERS, "order_status", "order_total", "currency", "created_at", "updated_at"
    )
    return get_top_n(orders, limit, F.desc("updated_at"), "order_id")


def recent_payments(warehouse: Warehouse, limit: int = 30) -> DataFrame:
    columns = [name for name in PAYMENTS.columns if name != "created_at"]
    return get_top_n(
        warehouse.live(PAYMENTS, *columns), limit, F.desc("updated_at"), "payment_id"
    )


def inventory_by_product(warehouse: Warehouse) -> DataFrame:
    stock = marts.realtime_inventory(warehouse).select(
        "inventory_id",
        "seller_name",
        "sku",
        "product_name",
        "category",
        "quantity_on_hand",
        "low_stock_threshold",
        "is_low_stock",
    )
    low_stock_first = "is_low_stock IS NOT TRUE"
    return with_row_number(
        stock,
        [
            low_stock_first,
            "quantity_on_hand IS NULL",
            "quantity_on_hand",
            "inventory_id",
        ],
    )


def stock_movement_audit(warehouse: Warehouse, limit: int = 50) -> DataFrame:
    movements = get_top_n(
        warehouse.live(STOCK_MOVEMENTS), limit, F.desc("created_at"), "movement_id"
    )
    movements = checkpoint_eagerly(movements)
    # Broadcast at most `limit` IDs so only those products' versions are shuffled and deduplicated.
    product_ids = F.broadcast(movements.select("product_id"))
    filtered_warehouse = Warehouse(
        lambda table: warehouse.versions(table).join(product_ids, "product_id", "semi")
    )
    products = filtered_warehouse.visible(PRODUCTS, "product_name")
    return lookup_join(
        movements, products, "product_id", blank=["product_name"]
    ).select(
        "list_position",
        "movement_id",
        "created_at",
        "product_name",
        "movement_type",
        "quantity_delta",
        "reason",
        "order_id",
    )


def seller_ranking(warehouse: Warehouse) -> DataFrame:
    return with_row_number(
        marts.seller_performance(warehouse), ["-net_revenue", "seller_id"]
    )


def top_products(warehouse: Warehouse, limit: int = 20) -> DataFrame:
    """Return the top products by units sold, grouped by product name, category and seller name.

    Unmatched products are grouped under empty strings.
    """
    group_columns = ("product_name", "category", "seller_name")
    sales = (
        warehouse.live(ORDER_ITEMS, "product_id", "quantity", "line_total")
        .groupBy("product_id")
        .agg(
            sum_counts("quantity").alias("units"),
            sum_money("line_total").alias("amount"),
        )
    )
    products = warehouse.visible(PRODUCTS, "seller_id", "product_name", "category")
    enriched_sales = sales.join(products, "product_id", "left")
    product_totals = (
        lookup_join(
            enriched_sales, warehouse.visible(SELLERS, "seller_name"), "seller_id"
        )
        .fillna("", group_columns)
        .groupBy(*group_columns)
        .agg(
            F.sum("units").alias("units_sold"), F.sum("amount").alias("ordered_amount")
        )
    )
    return get_top_n(product_totals, limit, F.desc("units_sold"), *group_columns)
