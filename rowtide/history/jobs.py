"""History job entry points. `data_dir` contains the version tables or, for audits, CDC messages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rowtide.history import as_of, audit, spells
from rowtide.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    SHIPMENTS,
    VERSION_COLUMNS,
    SourceTable,
)
from rowtide.sinks.generations import publish_single_table
from rowtide.sinks.scratch import resolve_output_dir
from rowtide.sources.messages import read_messages
from rowtide.sources.warehouse import Warehouse

FEBRUARY_FLASH_SALE = datetime(2025, 2, 14, 19, 30, tzinfo=timezone.utc)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest version. Deleted rows are flagged and keep their values."""
    return _get_current_with_deletes(Warehouse.open(spark, data_dir), CUSTOMERS)


def current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's latest version. Deleted rows are flagged and keep their values."""
    return _get_current_with_deletes(Warehouse.open(spark, data_dir), ORDER_ITEMS)


def current_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's latest version. Deleted rows are flagged and keep their values."""
    return _get_current_with_deletes(Warehouse.open(spark, data_dir), SHIPMENTS)


def _get_current_with_deletes(warehouse: Warehouse, table: SourceTable) -> DataFrame:
    return warehouse.current(table, *table.columns, *VERSION_COLUMNS)


def delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key ever deleted and its current state, for propagating deletes downstream."""
    return spells.summarize_deletions(Warehouse.open(spark, data_dir))


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each payment's status transitions with their timestamps."""
    return spells.get_payment_transitions(Warehouse.open(spark, data_dir))


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of transitions between each pair of order statuses."""
    return spells.order_status_durations(Warehouse.open(spark, data_dir))


def product_history_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 product dimension, with a validity interval per product state."""
    intervals = spells.build_product_scd2(Warehouse.open(spark, data_dir))
    return publish_single_table(
        intervals, resolve_output_dir(spark, output_dir, "dim_product_history")
    )


def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each low-stock period with its minimum quantity and whether a stockout occurred."""
    return spells.find_low_stock_episodes(Warehouse.open(spark, data_dir))


def hourly_batch_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states captured by CDC that an hourly batch extract would miss."""
    return spells.count_states_missed_by_refresh(Warehouse.open(spark, data_dir))


def orders_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = FEBRUARY_FLASH_SALE
) -> DataFrame:
    """Return a point-in-time snapshot of orders, flagging rows that were stale in the warehouse."""
    return as_of.get_orders_as_of(Warehouse.open(spark, data_dir), moment)


def executive_overview_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct historical end-of-day executive metrics."""
    return as_of.executive_overview_by_day(Warehouse.open(spark, data_dir))


def order_lines_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's unit price with the product's list price at the time of sale."""
    return as_of.get_prices_at_sale(Warehouse.open(spark, data_dir))


def stock_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product's running balance and oversold units for each stock movement."""
    return as_of.compute_running_stock(Warehouse.open(spark, data_dir))


def changed_columns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that each update changed, with their old and new values."""
    return audit.find_changed_fields(read_messages(spark, data_dir))


def image_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes whose before image differs from the prior state, suggesting a lost event."""
    return audit.find_before_image_mismatches(read_messages(spark, data_dir))


def republished_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes republished at a new offset, which offset-based deduplication cannot detect."""
    return audit.find_republished_changes(read_messages(spark, data_dir))


def order_event_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order's change events across all tables, in commit order."""
    return audit.build_order_trace(read_messages(spark, data_dir))
