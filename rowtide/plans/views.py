"""Dimension and fact views, each exposing the current, non-deleted rows of one source table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.schema import ORDERS, PAYMENTS, PRODUCTS, REFUNDS, SELLERS, STOCK_MOVEMENTS
from rowtide.sources.warehouse import Warehouse


def dim_sellers(warehouse: Warehouse) -> DataFrame:
    return warehouse.visible(SELLERS).drop("deleted_at")


def dim_products(warehouse: Warehouse) -> DataFrame:
    return warehouse.visible(PRODUCTS).drop("deleted_at")


def fact_orders(warehouse: Warehouse) -> DataFrame:
    return warehouse.visible(ORDERS).drop("deleted_at")


def fact_payments(warehouse: Warehouse) -> DataFrame:
    return warehouse.live(PAYMENTS)


def fact_inventory_movements(warehouse: Warehouse) -> DataFrame:
    return warehouse.live(STOCK_MOVEMENTS)


def fact_refunds(warehouse: Warehouse) -> DataFrame:
    return warehouse.live(REFUNDS)
