"""Entry points for data quality. `data_dir` contains the version tables and any source extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.quality import checks, constraints, reconcile, relations
from rowtide.schema import ORDERS
from rowtide.sinks.generations import publish_single_table
from rowtide.sinks.logs import QUALITY_RESULTS
from rowtide.sinks.scratch import resolve_output_dir
from rowtide.sources.extracts import read_extract
from rowtide.sources.messages import read_messages
from rowtide.sources.warehouse import Warehouse


def quality_check_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the five critical checks and record the results. A failed check does not fail the job."""
    return checks.run_checks(
        spark, Warehouse.open(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def quality_violating_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rows that fail a critical check for manual remediation."""
    violations = checks.find_violations(Warehouse.open(spark, data_dir))
    return publish_single_table(
        violations, resolve_output_dir(spark, output_dir, "quality_review")
    )


def quality_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill historical end-of-day results for the critical checks."""
    warehouse = Warehouse.open(spark, data_dir)
    return checks.backfill(
        spark, warehouse, resolve_output_dir(spark, output_dir)
    ).drop("details")


def quality_status_summary(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Summarize the results in `results_dir` by status, running a backfill if it is omitted."""
    return checks.summarize_by_status(
        _load_quality_results(spark, data_dir, results_dir)
    )


def recent_quality_results(
    spark: SparkSession, data_dir: str, results_dir: str | None = None, limit: int = 50
) -> DataFrame:
    """Return the latest results in `results_dir`, running a backfill if it is omitted."""
    return checks.latest_results(
        _load_quality_results(spark, data_dir, results_dir), limit
    )


def _load_quality_results(
    spark: SparkSession, data_dir: str, results_dir: str | None
) -> DataFrame:
    if results_dir is None:
        return checks.backfill(
            spark, Warehouse.open(spark, data_dir), resolve_output_dir(spark, None)
        )
    return QUALITY_RESULTS.read(spark, results_dir)


def domain_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live rows that violate the source database's domain constraints, per column."""
    return constraints.count_domain_violations(spark, Warehouse.open(spark, data_dir))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live rows with a duplicate customer email, seller SKU or inventory product ID."""
    return constraints.find_duplicate_keys(Warehouse.open(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live rows whose foreign key references a missing or hard-deleted row."""
    return relations.find_orphans(Warehouse.open(spark, data_dir))


def delete_cascade_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remaining rows that would be removed if deletes cascaded through foreign keys."""
    return relations.compute_delete_closure(Warehouse.open(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by current or historical email addresses."""
    return relations.find_linked_accounts(Warehouse.open(spark, data_dir))


def batch_vs_warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order counts and total amounts between a source extract and the warehouse."""
    extract = read_extract(spark, data_dir, ORDERS)
    return reconcile.compare_order_totals(extract, Warehouse.open(spark, data_dir))


def source_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order-level differences between a source extract and the warehouse."""
    extract = read_extract(spark, data_dir, ORDERS)
    return reconcile.find_order_differences(extract, Warehouse.open(spark, data_dir))


def rows_absent_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live rows missing from a new snapshot due to a lost delete or snapshot read event."""
    messages = read_messages(spark, data_dir)
    return reconcile.find_missing_from_snapshot(
        messages, Warehouse.open(spark, data_dir)
    )


def order_money_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose line item, payment or refund totals do not reconcile."""
    return reconcile.reconcile_order_amounts(Warehouse.open(spark, data_dir))


def stock_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's stock level against its stock movements."""
    return reconcile.reconcile_stock_ledger(Warehouse.open(spark, data_dir))
