"""Publish the dimensions, facts and marts as materialized tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.totals import MONEY_TOTAL, sum_money
from rowtide.operators.frames import union_by_name
from rowtide.plans import marts, views
from rowtide.schema import (
    INVENTORY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    SELLERS,
    STOCK_MOVEMENTS,
    TABLES,
    quoted,
)
from rowtide.sinks import folders
from rowtide.sinks.generations import get_current_generation_path, publish
from rowtide.sinks.logs import LOGS
from rowtide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ServingTable:
    name: str
    build: Callable[[Warehouse], DataFrame]
    control_column: str | None


SERVING_TABLES = (
    ServingTable("dim_sellers", views.dim_sellers, None),
    ServingTable("dim_products", views.dim_products, "price"),
    ServingTable("fact_orders", views.fact_orders, "order_total"),
    ServingTable("fact_payments", views.fact_payments, "amount"),
    ServingTable(
        "fact_inventory_movements", views.fact_inventory_movements, "quantity_delta"
    ),
    ServingTable("fact_refunds", views.fact_refunds, "refund_amount"),
    ServingTable(
        "mart_realtime_inventory", marts.realtime_inventory, "quantity_on_hand"
    ),
    ServingTable("mart_seller_performance", marts.seller_performance, "net_revenue"),
    ServingTable("mart_payment_monitoring", marts.payment_monitoring, "payment_amount"),
    ServingTable("mart_executive_overview", marts.executive_overview, "gmv"),
)

_INPUT_TABLES = (
    SELLERS,
    PRODUCTS,
    INVENTORY,
    ORDERS,
    STOCK_MOVEMENTS,
    PAYMENTS,
    REFUNDS,
)


def register_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register the warehouse as temporary views for `spark.sql`, without writing any data.

    In addition to the serving table and log views, each source table gets `cur_<table>` with all
    versions and `current_<table>` with the latest version per primary key, including deletes.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    for source in TABLES:
        warehouse.versions(source).createOrReplaceTempView(f"cur_{source.name}")
        warehouse.merged(source).createOrReplaceTempView(f"current_{source.name}")
    for table in SERVING_TABLES:
        table.build(warehouse).createOrReplaceTempView(table.name)
    for log in LOGS:
        log.read(spark, warehouse_dir).createOrReplaceTempView(log.name)


def publish_tables(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Publish the serving tables from a single warehouse snapshot and register temporary views.

    If `database` is given, also create persistent catalog views there for other sessions.
    """
    snapshot = warehouse.resolved(_INPUT_TABLES)
    tables = {table.name: table.build(snapshot) for table in SERVING_TABLES}
    published = publish(spark, tables, output_dir)
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    if database:
        generation_dir = folders.qualify_path(
            spark, get_current_generation_path(spark, output_dir)
        )
        for name in published:
            parquet_source = f"parquet.{quoted(f'{generation_dir}/{name}')}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS SELECT * FROM {parquet_source}"
            )
    return published


def compute_control_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return each published table's row count and control column sum for reconciling copies."""

    def compute_table_totals(table: ServingTable) -> DataFrame:
        total = sum_money(table.control_column) if table.control_column else F.lit(None)
        return published[table.name].agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total.cast(MONEY_TOTAL).alias("control_total"),
        )

    return union_by_name(map(compute_table_totals, SERVING_TABLES))
