"""Entry points for batch ingestion. `data_dir` contains the messages and any existing tables.

`output_dir` is the warehouse that a job writes to. Jobs are idempotent for the same input
messages. For a directory that keeps receiving new messages, use the stream processor.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import timestamp_literal
from rowtide.ingest import (
    dead_letters,
    drift,
    load,
    merge,
    records,
    restore,
    snapshot,
    state,
)
from rowtide.ingest.envelope import get_processed_changes, decode, parse_messages
from rowtide.ingest.quarantine import DEAD_LETTER_INPUTS, quarantine_failed_messages
from rowtide.ingest.resync import resync
from rowtide.operators.frames import create_literal_df, union_by_name
from rowtide.plans.marts import EXECUTIVE_INPUTS, executive_overview
from rowtide.schema import (
    COLUMN_TYPES,
    LONG,
    ORDERS,
    POSITION_KEY,
    TABLES,
    TEXT,
    VERSION_COLUMNS,
    get_source_table,
)
from rowtide.sinks.generations import new_generation
from rowtide.sinks.loads import derive_load_id
from rowtide.sinks.logs import PROCESSOR_LOG, RAW_CHANGE_LOG
from rowtide.sinks.scratch import resolve_output_dir
from rowtide.sinks.version_tables import append_versions
from rowtide.sources.extracts import read_extract
from rowtide.sources.messages import read_messages
from rowtide.sources.warehouse import COMPACTED, ROW_KEY, Warehouse

ORDERS_EXTRACTED_AT = datetime(2025, 3, 19, tzinfo=timezone.utc)
SOURCE_WIDENED_AT = datetime(2025, 4, 1, tzinfo=timezone.utc)


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message delivery as processed, skipped or failed, with the reason."""
    return decode(read_messages(spark, data_dir)).select(
        *POSITION_KEY, "outcome", "reason"
    )


def raw_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the messages to the audit log, with key, version and JSON images; return the rows."""
    messages = read_messages(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    load_id = derive_load_id(messages)
    RAW_CHANGE_LOG.append(
        records.raw_log_rows(parse_messages(messages)), output_dir, load_id
    )
    return RAW_CHANGE_LOG.read(spark, output_dir, load_id)


def processor_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a log entry for each processed or failed message, and return the entries."""
    messages = read_messages(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    load_id = derive_load_id(messages)
    PROCESSOR_LOG.append(
        records.build_processor_log_rows(decode(messages)), output_dir, load_id
    )
    return PROCESSOR_LOG.read(spark, output_dir, load_id)


def typed_row_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each valid change to its version table, and return the union of all ten tables."""
    messages = read_messages(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    load.load_versions(messages, output_dir)
    versions = Warehouse.open(spark, output_dir).stacked(
        TABLES, lambda table: table.stored_columns
    )
    return versions.selectExpr(*ROW_KEY, *COLUMN_TYPES, *VERSION_COLUMNS)


def latest_state_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change with the highest version for each key of each table."""
    return state.get_latest_state(read_messages(spark, data_dir))


def latest_state_in_commit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's latest change by commit time and full offset, unaffected by wraparound."""
    return state.get_latest_state(read_messages(spark, data_dir), state.COMMIT_ORDER)


def version_wrap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose highest version is not their latest change due to offset wraparound."""
    return state.find_offset_wrap_conflicts(read_messages(spark, data_dir))


def dead_letter_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the failed messages unchanged, and return all quarantined messages."""
    output_dir = resolve_output_dir(spark, output_dir)
    decoded = decode(read_messages(spark, data_dir)).selectExpr(*DEAD_LETTER_INPUTS)
    quarantine_failed_messages(decoded, output_dir)
    return dead_letters.read_quarantined(spark, output_dir)


def dead_letter_stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose row is missing or stale because their latest change was rejected."""
    return dead_letters.find_stale_keys(read_messages(spark, data_dir))


def dead_letter_queue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List a warehouse's dead letters with their processor log error and raw log row counts."""
    return dead_letters.read_dead_letters_with_log_counts(spark, warehouse_dir)


def redrive_quarantine(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Repair a warehouse's dead letters, load the valid ones, and report the status of each."""
    dead_letters.redrive(spark, warehouse_dir)
    return dead_letters.build_redrive_report(spark, warehouse_dir)


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid messages, quarantine failed ones, and then redrive those that can be repaired."""
    messages = read_messages(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    load.load_messages(messages, output_dir, derive_load_id(messages))
    return redrive_quarantine(spark, output_dir)


def backfill_raw_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str, month: str
) -> DataFrame:
    """Overwrite one raw log month (e.g. 202503); return monthly row counts before and after."""
    return load.backfill_month(read_messages(spark, data_dir), warehouse_dir, month)


def consolidate_logs(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact small files in both logs without pausing ingestion; return monthly file counts."""
    logs = (RAW_CHANGE_LOG, PROCESSOR_LOG)
    file_counts = [
        (log.name, *month_counts)
        for log in logs
        for month_counts in log.consolidate(spark, warehouse_dir)
    ]
    schema = {
        "log_name": TEXT,
        "log_month": TEXT,
        "files_before": LONG,
        "files_after": LONG,
    }
    return create_literal_df(spark, file_counts, schema)


def restore_version_tables(
    spark: SparkSession, warehouse_dir: str, force: bool = False
) -> DataFrame:
    """Rebuild a warehouse's version tables from its raw log, and return a summary of its sinks."""
    restore.restore_versions(spark, warehouse_dir, force)
    return load.summarize_sinks(spark, warehouse_dir)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extra, missing and invalid fields, with message counts and first/last seen times."""
    return drift.build_drift_report(read_messages(spark, data_dir))


def evolve_tables_with_new_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = SOURCE_WIDENED_AT,
) -> DataFrame:
    """Load messages in two batches with schema evolution; return the new fields' current values."""
    messages = read_messages(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    is_first_batch = F.col("arrived_at") < timestamp_literal(second_load_from)
    for batch in (messages.where(is_first_batch), messages.where(~is_first_batch)):
        load.load_versions(batch, output_dir, widen=True)
    return drift.current_new_values(Warehouse.open(spark, output_dir))


def compact_version_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the version tables to one row per key. `output_dir` may be the same as `data_dir`."""
    return merge.compact(
        spark, Warehouse.open(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def merge_changes_into_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the messages into the version tables, and report the merge action for each key."""
    warehouse = Warehouse.open(spark, data_dir)
    return merge.merge(
        read_messages(spark, data_dir), warehouse, resolve_output_dir(spark, output_dir)
    )


def initial_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    taken_at: datetime = ORDERS_EXTRACTED_AT,
    table: str = ORDERS.name,
) -> DataFrame:
    """Bootstrap a table from a source extract and the changes made after it."""
    source_table = get_source_table(table)
    output_dir = resolve_output_dir(spark, output_dir)
    extract = read_extract(spark, data_dir, source_table)
    messages = read_messages(spark, data_dir)
    return snapshot.bootstrap(extract, messages, source_table, taken_at, output_dir)


def resync_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    taken_at: datetime,
    table: str = ORDERS.name,
) -> DataFrame:
    """Reconcile a live warehouse table with a source extract; append and return the corrections."""
    source_table = get_source_table(table)
    return resync(
        read_extract(spark, data_dir, source_table),
        source_table,
        taken_at,
        warehouse_dir,
    )


def resync_orders_from_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    taken_at: datetime = ORDERS_EXTRACTED_AT,
) -> DataFrame:
    """Merge the messages into a copy of the orders table, then reconcile it with the extract."""
    incoming = records.version_rows(
        get_processed_changes(read_messages(spark, data_dir), ORDERS), ORDERS
    )
    merged = Warehouse.open(spark, data_dir).merged(ORDERS, incoming)
    with new_generation(
        spark, resolve_output_dir(spark, output_dir, "resynced")
    ) as generation_dir:
        append_versions(spark, lambda _: merged, generation_dir, COMPACTED, [ORDERS])
        return resync_table(spark, data_dir, generation_dir, taken_at)


def messages_to_executive_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the messages to a copy of the warehouse; return the executive KPIs before and after."""
    before = Warehouse.open(spark, data_dir)
    copy_dir = resolve_output_dir(spark, output_dir, "caught_up")
    after = load.copy_and_apply_changes(
        read_messages(spark, data_dir), before, EXECUTIVE_INPUTS, copy_dir
    )
    return union_by_name(
        executive_overview(warehouse).select(F.lit(stage).alias("stage"), "*")
        for stage, warehouse in (("before", before), ("after", after))
    )
