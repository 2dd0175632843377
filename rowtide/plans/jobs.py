"""Entry points for the serving layer. `data_dir` contains the version tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import dashboard, feeds, marts, panels, serving, views
from rowtide.sinks.generations import publish_single_table
from rowtide.sinks.scratch import resolve_output_dir
from rowtide.sources.warehouse import Warehouse


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over a warehouse's tables, logs, dimensions, facts and marts."""
    serving.register_views(spark, data_dir)
    return spark.sql(statement)


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each seller, excluding hard and soft deletes."""
    return views.dim_sellers(Warehouse.open(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each product, excluding hard and soft deletes."""
    return views.dim_products(Warehouse.open(spark, data_dir))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each order, excluding hard and soft deletes."""
    return views.fact_orders(Warehouse.open(spark, data_dir))


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each payment in any status, excluding hard deletes."""
    return views.fact_payments(Warehouse.open(spark, data_dir))


def fact_inventory_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each stock movement, excluding hard deletes."""
    return views.fact_inventory_movements(Warehouse.open(spark, data_dir))


def fact_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each refund in any status, excluding hard deletes."""
    return views.fact_refunds(Warehouse.open(spark, data_dir))


def mart_realtime_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels with product and seller details and low-stock and out-of-stock flags."""
    return marts.realtime_inventory(Warehouse.open(spark, data_dir))


def mart_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and refunds per seller, counted once per payment-refund pair."""
    return marts.seller_performance(Warehouse.open(spark, data_dir))


def mart_seller_performance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and refunds per seller without double counting."""
    return marts.seller_performance_corrected(Warehouse.open(spark, data_dir))


def mart_payment_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total amount and latest update time per status."""
    return marts.payment_monitoring(Warehouse.open(spark, data_dir))


def mart_executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, cancellation, payment, GMV, refund and active seller totals as a single row."""
    return marts.executive_overview(Warehouse.open(spark, data_dir))


def recent_orders(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most recently updated orders."""
    return panels.recent_orders(Warehouse.open(spark, data_dir), limit)


def recent_payments(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Return the current state of the most recently updated payments."""
    return panels.recent_payments(Warehouse.open(spark, data_dir), limit)


def inventory_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank inventory by restocking priority: low stock first, then by quantity."""
    return panels.inventory_by_product(Warehouse.open(spark, data_dir))


def stock_movement_audit(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the latest stock movements with product names."""
    return panels.stock_movement_audit(Warehouse.open(spark, data_dir), limit)


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by net revenue."""
    return panels.seller_ranking(Warehouse.open(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top products by units ordered."""
    return panels.top_products(Warehouse.open(spark, data_dir), limit)


def order_fulfilment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer and payment, shipment, delivery and refund milestones."""
    return feeds.build_fulfilment_timeline(Warehouse.open(spark, data_dir))


def product_availability_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish product availability and blocking reasons for search and the storefront."""
    feed = feeds.build_product_availability(Warehouse.open(spark, data_dir))
    return publish_single_table(
        feed, resolve_output_dir(spark, output_dir, "product_availability")
    )


def publish_serving_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the dimensions, facts and marts together and return row counts and control totals."""
    serving_dir = resolve_output_dir(spark, output_dir, "serving")
    published = serving.publish_tables(
        spark, Warehouse.open(spark, data_dir), serving_dir, database
    )
    return serving.compute_control_totals(published)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the executive, inventory, seller and payment panels and return the tiles."""
    warehouse = Warehouse.open(spark, data_dir)
    return dashboard.refresh(
        spark, warehouse, resolve_output_dir(spark, output_dir, "dashboard")
    )
