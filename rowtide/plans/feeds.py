"""Denormalized feeds for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, to_micros
from rowtide.functions.totals import sum_counts
from rowtide.operators.joins import lookup_join
from rowtide.plans.marts import IS_ACTIVE_SELLER
from rowtide.schema import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    SELLERS,
    SHIPMENTS,
)
from rowtide.sources.warehouse import Warehouse


def build_fulfilment_timeline(warehouse: Warehouse) -> DataFrame:
    """Return visible orders with customer name and payment, shipment, delivery and refund times."""
    payments = (
        warehouse.live(PAYMENTS, "order_id", "paid_at")
        .groupBy("order_id")
        .agg(F.count("*").alias("payments"), F.min("paid_at").alias("first_paid_at"))
    )
    shipments = (
        warehouse.live(SHIPMENTS, "order_id", "shipped_at", "delivered_at")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("shipments"),
            F.min("shipped_at").alias("first_shipped_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    refunds = (
        warehouse.live(REFUNDS, "order_id", "refunded_at")
        .groupBy("order_id")
        .agg(F.min("refunded_at").alias("first_refunded_at"))
    )
    orders = (
        warehouse.visible(
            ORDERS, "customer_id", "order_status", "created_at", "cancelled_at"
        )
        .join(payments, "order_id", "left")
        .join(shipments, "order_id", "left")
        .join(refunds, "order_id", "left")
    )
    delivery_micros_sql = "unix_micros(last_delivered_at) - unix_micros(created_at)"
    return lookup_join(
        orders, warehouse.visible(CUSTOMERS, "full_name"), "customer_id"
    ).selectExpr(
        "order_id",
        "order_status",
        "full_name AS customer_name",
        "created_at",
        "cancelled_at",
        "coalesce(payments, 0) AS payment_attempts",
        "coalesce(shipments, 0) AS shipment_count",
        "first_paid_at",
        "first_shipped_at",
        "last_delivered_at",
        "first_refunded_at",
        f"({delivery_micros_sql}) / {to_micros(HOUR)} AS hours_to_deliver",
    )


def build_product_availability(warehouse: Warehouse) -> DataFrame:
    """Return available stock and the first blocking reason per product, including deleted ones."""
    available_units_sql = (
        "greatest(CAST(quantity_on_hand AS bigint) - reserved_quantity, 0)"
    )
    stock = (
        warehouse.live(INVENTORY, "product_id", "quantity_on_hand", "reserved_quantity")
        .groupBy("product_id")
        .agg(sum_counts(available_units_sql).alias("free_units"))
    )
    sellers = warehouse.live(SELLERS, "status", "deleted_at").selectExpr(
        "seller_id", f"{IS_ACTIVE_SELLER} AS seller_active"
    )
    products = warehouse.current(
        PRODUCTS, "seller_id", "sku", "status", "is_deleted", "deleted_at"
    )
    blocked_by_sql = f"""CASE
        WHEN {PRODUCTS.gone} THEN 'product_deleted'
        WHEN status IS DISTINCT FROM 'ACTIVE' THEN 'product_status'
        WHEN seller_active IS NOT TRUE THEN 'seller'
        WHEN coalesce(free_units, 0) = 0 THEN 'no_stock'
    END"""
    return lookup_join(
        products.join(stock, "product_id", "left"), sellers, "seller_id"
    ).selectExpr(
        "product_id",
        "seller_id",
        "sku",
        "coalesce(free_units, 0) AS available_quantity",
        f"{blocked_by_sql} IS NULL AS sellable",
        f"{blocked_by_sql} AS blocked_by",
    )
