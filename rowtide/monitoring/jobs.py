"""Entry points for monitoring. `data_dir` holds messages, version tables or both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.ingest.envelope import decode, parse_messages
from rowtide.ingest.load import decoded_once
from rowtide.ingest.records import (
    LOG_INPUTS,
    RAW_INPUTS,
    build_processor_log_rows,
    raw_log_rows,
)
from rowtide.monitoring import health, topics, writes
from rowtide.quality import checks
from rowtide.session import run_concurrently
from rowtide.sinks.loads import derive_load_id
from rowtide.sinks.logs import OFFSET_SNAPSHOTS, PROCESSOR_LOG, RAW_CHANGE_LOG
from rowtide.sinks.scratch import resolve_output_dir
from rowtide.sources.messages import read_messages
from rowtide.sources.warehouse import Warehouse


def health_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report volume, freshness, failed messages and failed checks from a warehouse's logs."""
    return health.check_health(spark, warehouse_dir)


def health_page_refresh(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Refresh the dashboard's health page from a warehouse's logs and return the tiles."""
    return health.publish_page(spark, warehouse_dir, f"{output_dir}/health_page")


def health_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log a directory's messages, run quality checks on its version tables and report health."""
    messages, output_dir = read_messages(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )
    load_id = derive_load_id(messages)
    with decoded_once(messages, *RAW_INPUTS, *LOG_INPUTS) as decoded:
        *_, results = run_concurrently(
            spark,
            lambda: RAW_CHANGE_LOG.append(raw_log_rows(decoded), output_dir, load_id),
            lambda: PROCESSOR_LOG.append(
                build_processor_log_rows(decoded), output_dir, load_id
            ),
            lambda: checks.run_checks(
                spark, Warehouse.open(spark, data_dir), output_dir
            ),
        )
    return health.check_health(spark, output_dir, results)


def event_counts_by_table_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change events per table and operation, with subtotals and a total."""
    return health.count_events(
        raw_log_rows(parse_messages(read_messages(spark, data_dir)))
    )


def topic_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's event count, latest event time and lag behind the freshest topic."""
    return health.topic_freshness(
        raw_log_rows(parse_messages(read_messages(spark, data_dir)))
    )


def recent_processor_log(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the processor log entries for the latest messages."""
    return health.latest_entries(
        build_processor_log_rows(decode(read_messages(spark, data_dir))), limit
    )


def consumer_lag_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    consumer_group: str = "warehouse-writer",
) -> DataFrame:
    """Record per-partition lag snapshots for a simulated consumer that runs once an hour."""
    messages = read_messages(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    load_id = derive_load_id(messages, consumer_group)
    OFFSET_SNAPSHOTS.append(
        topics.compute_lag_snapshots(messages, consumer_group), output_dir, load_id
    )
    return OFFSET_SNAPSHOTS.read(spark, output_dir, load_id)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition, which may indicate data loss."""
    return topics.find_offset_gaps(read_messages(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's hot keys and estimate their message counts."""
    return topics.find_hot_keys(read_messages(spark, data_dir))


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that appear in multiple partitions and so may arrive out of order."""
    return topics.find_multi_partition_keys(read_messages(spark, data_dir))


def late_version_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions that were ingested after a newer version of the same key."""
    return writes.find_late_arrivals(Warehouse.open(spark, data_dir))


def approx_ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of commit-to-warehouse latency per table and day."""
    return writes.estimate_delay_percentiles(Warehouse.open(spark, data_dir))


def approx_distinct_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keys changed per day and week, to gauge compaction savings."""
    return writes.estimate_distinct_changed_keys(Warehouse.open(spark, data_dir))
