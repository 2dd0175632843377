"""Refresh the dashboard's panel and tile tables, isolating failures per table."""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import format_latest_event_time
from rowtide.functions.totals import sum_counts
from rowtide.operators.frames import create_literal_df, combine_single_rows
from rowtide.plans import marts, panels
from rowtide.schema import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    TABLES,
    TEXT,
    SourceTable,
)
from rowtide.session import map_concurrently
from rowtide.sinks.generations import new_generation, write_and_reload
from rowtide.sinks.scratch import materialized
from rowtide.sources.warehouse import ResolvedWarehouse, Warehouse

log = logging.getLogger(__name__)

PANELS = {
    "executive/recent_orders": panels.recent_orders,
    "inventory/inventory_by_product": panels.inventory_by_product,
    "inventory/stock_movement_audit": panels.stock_movement_audit,
    "sellers/seller_ranking": panels.seller_ranking,
    "sellers/top_products": panels.top_products,
    "payments/mart_payment_monitoring": marts.payment_monitoring,
    "payments/recent_payments": panels.recent_payments,
}

_INPUT_TABLES = [table for table in TABLES if table not in (CUSTOMERS, SHIPMENTS)]
_SPARK_ERRORS = (PySparkException, Py4JJavaError)


def refresh(spark: SparkSession, warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write all panels and tiles to a new generation and return the tiles as a single row.

    Outputs that fail to load are logged, recorded in the `unavailable` table, and rebuilt from
    an empty warehouse.
    """
    snapshot = _resolve_readable_tables(spark, warehouse)
    tiles = {
        "tiles/executive": (marts.executive_overview, snapshot),
        "tiles/orders": (_build_order_tiles, snapshot),
        "tiles/stock": (_build_stock_tiles, snapshot),
        "tiles/freshness": (_build_freshness_tiles, warehouse),
    }
    outputs = {**{name: (build, snapshot) for name, build in PANELS.items()}, **tiles}
    with new_generation(spark, output_dir) as generation_dir:
        results = map_concurrently(
            spark,
            lambda name: _write_with_empty_fallback(
                spark, *outputs[name], f"{generation_dir}/{name}"
            ),
            outputs,
        )
        failed = [
            [name] for name, (_, is_loaded) in zip(outputs, results) if not is_loaded
        ]
        write_and_reload(
            create_literal_df(spark, failed, {"output": TEXT}),
            f"{generation_dir}/unavailable",
        )
    return combine_single_rows(
        [df for name, (df, _) in zip(outputs, results) if name in tiles]
    )


def _build_order_tiles(warehouse: Warehouse) -> DataFrame:
    return warehouse.visible(ORDERS, "order_id").agg(
        F.count("*").alias("current_orders")
    )


def _build_stock_tiles(warehouse: Warehouse) -> DataFrame:
    return marts.realtime_inventory(warehouse).agg(
        sum_counts("is_low_stock").alias("low_stock_products"),
        sum_counts("is_out_of_stock").alias("out_of_stock_products"),
    )


def _build_freshness_tiles(warehouse: Warehouse) -> DataFrame:
    latest_event_time = format_latest_event_time("ingested_at").alias(
        "latest_inventory_event"
    )
    return warehouse.versions(INVENTORY).agg(latest_event_time)


def _resolve_readable_tables(spark: SparkSession, warehouse: Warehouse) -> Warehouse:
    """Materialize each table's current rows once, deferring read errors until the table is used."""

    def resolve(table: SourceTable) -> DataFrame | Exception:
        try:
            return materialized(warehouse.current(table, *table.stored_columns))
        except _SPARK_ERRORS as error:
            return error

    results = dict(zip(_INPUT_TABLES, map_concurrently(spark, resolve, _INPUT_TABLES)))

    def load(table: SourceTable) -> DataFrame:
        result = results[table]
        if isinstance(result, Exception):
            raise result
        return result

    return ResolvedWarehouse(load)


def _write_with_empty_fallback(
    spark: SparkSession,
    build: Callable[[Warehouse], DataFrame],
    warehouse: Warehouse,
    path: str,
) -> tuple[DataFrame, bool]:
    try:
        return write_and_reload(build(warehouse), path), True
    except _SPARK_ERRORS as error:
        log.warning("%s could not be loaded and is left empty: %s", path, error)
        return (
            write_and_reload(build(Warehouse.without_rows(spark)), path, mode="append"),
            False,
        )
