"""Entry points for streaming jobs. `data_dir` contains the messages and any initial state.

Without a trigger `interval` such as '10 seconds', a job stops once it has caught up. When rerun
with the same directories, it resumes from its checkpoint. `widen` enables schema evolution: the
processor adds a column for each new field, which is otherwise retained only in the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.ingest.load import summarize_sinks
from rowtide.sinks.scratch import resolve_output_dir
from rowtide.sources.messages import read_messages, stream_messages, stream_topics
from rowtide.sources.warehouse import Warehouse
from rowtide.streaming import processor
from rowtide.streaming.landing import LandingTable
from rowtide.streaming.orders import CurrentOrders, OrderRates, PaymentMatches
from rowtide.streaming.payments import PaymentTotals
from rowtide.streaming.seller_mart import SellerMart
from rowtide.streaming.stock import InventoryMart, LowStockAlerts, SaleBursts


def ingest_change_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    interval: str | None = None,
    widen: bool = False,
) -> DataFrame:
    """Ingest message files into a warehouse and return a summary of its tables and logs."""
    output_dir = resolve_output_dir(spark, output_dir)
    messages_df = stream_messages(spark, data_dir)
    processor.start(
        messages_df, output_dir, progress_dir, interval, widen
    ).awaitTermination()
    return summarize_sinks(spark, output_dir)


def ingest_topics(
    spark: SparkSession,
    brokers: str,
    topic_prefix: str,
    output_dir: str,
    progress_dir: str | None = None,
    interval: str | None = None,
    widen: bool = False,
) -> DataFrame:
    """Ingest the ten Kafka topics into a warehouse and return a summary of its tables and logs."""
    messages_df = stream_topics(spark, brokers, topic_prefix)
    processor.start(
        messages_df, output_dir, progress_dir, interval, widen
    ).awaitTermination()
    return summarize_sinks(spark, output_dir)


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    progress_dir: str | None = None,
    widen: bool = False,
) -> DataFrame:
    """Rebuild a warehouse from scratch by replaying message files, and validate the result."""
    return processor.rebuild(
        stream_messages(spark, data_dir), warehouse_dir, progress_dir, widen
    )


def rebuild_from_topics(
    spark: SparkSession,
    brokers: str,
    topic_prefix: str,
    warehouse_dir: str,
    progress_dir: str | None = None,
    widen: bool = False,
) -> DataFrame:
    """Rebuild a warehouse from scratch by replaying the Kafka topics, and validate the result."""
    messages_df = stream_topics(spark, brokers, topic_prefix)
    return processor.rebuild(messages_df, warehouse_dir, progress_dir, widen)


def stream_dedupe_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write each message to the landing table exactly once, however late duplicates arrive."""
    view = LandingTable(spark, resolve_output_dir(spark, output_dir, "landing"))
    return view.follow(stream_messages(spark, data_dir), interval)


def stream_current_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table with the latest state of every order."""
    view = CurrentOrders(spark, resolve_output_dir(spark, output_dir, "current_orders"))
    return view.follow(stream_messages(spark, data_dir), interval)


def stream_order_rate_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain new order count and value per 15-minute window (5-minute slide) to detect spikes."""
    view = OrderRates(spark, resolve_output_dir(spark, output_dir, "order_rates"))
    return view.follow(stream_messages(spark, data_dir), interval)


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track whether each new order had a successful payment within 30 minutes."""
    view = PaymentMatches(
        spark, resolve_output_dir(spark, output_dir, "payment_matches")
    )
    return view.follow(stream_messages(spark, data_dir), interval)


def stream_payment_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the payment count, total amount and latest update time per status."""
    view = PaymentTotals(spark, resolve_output_dir(spark, output_dir, "payment_totals"))
    return view.follow(stream_messages(spark, data_dir), interval)


def stream_inventory_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Seed the inventory mart from the warehouse, then apply stock, product and seller changes."""
    mart_dir = resolve_output_dir(spark, output_dir, "inventory_mart")
    view = InventoryMart(spark, mart_dir, Warehouse.open(spark, data_dir))
    return view.follow(stream_messages(spark, data_dir), interval)


def stream_low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an alert for each transition to low stock or out of stock."""
    view = LowStockAlerts(
        spark, resolve_output_dir(spark, output_dir, "low_stock_alerts")
    )
    return view.follow(stream_messages(spark, data_dir), interval)


def stream_sale_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each product's sales with a 10-minute inactivity gap to detect flash sales."""
    view = SaleBursts(spark, resolve_output_dir(spark, output_dir, "sale_bursts"))
    return view.follow(stream_messages(spark, data_dir), interval)


def incremental_seller_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the corrected seller mart, apply messages in weekly batches, and report the deltas."""
    mart = SellerMart(spark, resolve_output_dir(spark, output_dir, "seller_mart"))
    mart.start(Warehouse.open(spark, data_dir))
    mart.apply_weekly(read_messages(spark, data_dir))
    return mart.with_change_since_start()
