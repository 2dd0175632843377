"""Load message batches into a warehouse and summarize its sinks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import in_month
from rowtide.ingest.drift import (
    OTHER_FIELDS,
    append_with_schema_evolution,
    with_new_fields,
)
from rowtide.ingest.envelope import APPLIED_TO, decode, parse_messages, with_json_texts
from rowtide.ingest.quarantine import DEAD_LETTER_INPUTS, quarantine_failed_messages
from rowtide.ingest.records import (
    LOG_INPUTS,
    RAW_INPUTS,
    VERSION_INPUTS,
    build_processor_log_rows,
    raw_log_rows,
    version_rows,
)
from rowtide.operators.frames import union_by_name
from rowtide.schema import TABLES, VERSION_COLUMNS, SourceTable
from rowtide.session import map_concurrently, use_default_settings, run_concurrently
from rowtide.sinks.generations import new_generation
from rowtide.sinks.loads import atomically, derive_load_id
from rowtide.sinks.logs import PROCESSOR_LOG, RAW_CHANGE_LOG
from rowtide.sinks.scratch import checkpoint_eagerly, staged
from rowtide.sinks.version_tables import append_versions
from rowtide.sources.warehouse import ROW_KEY, Warehouse

_STAGE_OPTIONS = {
    # Staged messages are read only once or twice, so dictionary encoding is not worth the hashing.
    "parquet.enable.dictionary": False,
    # Each open file buffers a row group, and the row group size is also the minimum split size.
    "parquet.block.size": 2**23,
}
_STAGE_SETTINGS = {
    # With one writer per partition, a task buffers a row group for each instead of sorting its input.
    "spark.sql.maxConcurrentOutputFileWriters": str(2 * len(TABLES)),
    # Sinks sort each split in memory, where JSON takes several times its on-disk size.
    "spark.sql.files.maxPartitionBytes": "64m",
}
# The raw log's JSON columns make up most of a staged row. Without them, a split of the usual size
# would give each sink task several times as many rows to sort.
_SETTINGS_WITHOUT_TEXTS = {"spark.sql.files.maxPartitionBytes": "16m"}


@contextmanager
def decoded_once(
    messages: DataFrame, *expressions: str, widen: bool = False
) -> Iterator[DataFrame]:
    """Decode messages once and stage the selected columns for reuse across multiple writes.

    The rows are staged in the shared directory as Parquet, partitioned by version table, so later
    writes benefit from column or partition pruning. With `widen`, fields that are not in the table
    schema are also retained.
    """
    decoded = with_json_texts(decode(messages))
    select_exprs = list(dict.fromkeys([*expressions, APPLIED_TO]))
    if widen:
        decoded = with_new_fields(decoded)
        select_exprs = [*select_exprs, OTHER_FIELDS]
    with (
        use_default_settings(messages.sparkSession, _STAGE_SETTINGS),
        staged(
            decoded.selectExpr(*select_exprs), APPLIED_TO, _STAGE_OPTIONS
        ) as staged_messages,
    ):
        yield staged_messages


def load_versions(messages: DataFrame, warehouse_dir: str, widen: bool = False) -> None:
    """Append messages to the version tables only, as one load with an ID derived from them."""
    load_id = derive_load_id(messages)
    with (
        decoded_once(messages, *VERSION_INPUTS, widen=widen) as decoded,
        atomically(messages.sparkSession, warehouse_dir, load_id),
    ):
        _route_to_version_tables(decoded, warehouse_dir, load_id)


def _route_to_version_tables(
    decoded: DataFrame, warehouse_dir: str, load_id: str
) -> None:
    """Route each processed message to its version table, including any retained new fields."""
    if OTHER_FIELDS in decoded.columns:
        append_with_schema_evolution(decoded, warehouse_dir, load_id)
    else:
        build_rows = partial(version_rows, decoded)
        append_versions(decoded.sparkSession, build_rows, warehouse_dir, load_id)


def load_messages(
    messages: DataFrame,
    warehouse_dir: str,
    load_id: str,
    widen: bool = False,
    on_written: Callable[[str], None] = lambda sink: None,
    written: Collection[str] = (),
) -> None:
    """Append messages to the raw log, version tables, processor log and dead-letter queue.

    The load is atomic for readers, so the sinks are written concurrently. `on_written` is called
    with 'raw' and then 'versions', and from other threads with 'log' and 'dead_letters'. After a
    failure, retry with the same `load_id`; no rows are duplicated. With `widen`, new fields are
    added as columns.

    `written` lists the sinks that a previous attempt wrote from the same messages. They are
    skipped, but still trigger `on_written`. If it lists every sink, no messages are read.
    """
    spark = messages.sparkSession
    write_failed = Event()
    pending_sinks = [
        sink
        for sink in ("raw", "versions", "log", "dead_letters")
        if sink not in written
    ]
    raw_inputs, settings = (
        (RAW_INPUTS, {}) if "raw" in pending_sinks else ((), _SETTINGS_WITHOUT_TEXTS)
    )
    inputs = (*raw_inputs, *VERSION_INPUTS, *LOG_INPUTS, *DEAD_LETTER_INPUTS)
    with (
        use_default_settings(spark, settings),
        (
            decoded_once(messages, *inputs, widen=widen)
            if pending_sinks
            else nullcontext()
        ) as decoded,
        atomically(spark, warehouse_dir, load_id),
    ):

        def write_changes() -> None:
            if "raw" in pending_sinks:
                RAW_CHANGE_LOG.append(raw_log_rows(decoded), warehouse_dir, load_id)
            on_written("raw")
            if not write_failed.is_set():
                if "versions" in pending_sinks:
                    _route_to_version_tables(decoded, warehouse_dir, load_id)
                on_written("versions")

        def write_log() -> None:
            if "log" in pending_sinks:
                PROCESSOR_LOG.append(
                    build_processor_log_rows(decoded), warehouse_dir, load_id
                )
            on_written("log")

        def write_dead_letters() -> None:
            if "dead_letters" in pending_sinks:
                quarantine_failed_messages(
                    decoded.where(f"{APPLIED_TO} IS NULL"), warehouse_dir, load_id
                )
            on_written("dead_letters")

        def run_write(write_fn: Callable[[], None]) -> None:
            try:
                write_fn()
            except Exception:
                write_failed.set()
                raise

        map_concurrently(
            spark, run_write, [write_changes, write_log, write_dead_letters]
        )


def copy_and_apply_changes(
    messages: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[SourceTable],
    output_dir: str,
) -> Warehouse:
    """Copy `tables` with their changes appended, and write a raw log of all the messages."""
    spark = messages.sparkSession
    with (
        new_generation(spark, output_dir) as generation_dir,
        decoded_once(messages, *RAW_INPUTS, *VERSION_INPUTS) as decoded,
    ):

        def union_versions(table: SourceTable) -> DataFrame:
            return union_by_name(
                [warehouse.versions(table), version_rows(decoded, table)]
            )

        run_concurrently(
            spark,
            lambda: RAW_CHANGE_LOG.append(
                raw_log_rows(decoded), generation_dir, "catch-up"
            ),
            lambda: append_versions(
                spark, union_versions, generation_dir, "catch-up", tables
            ),
        )
    return Warehouse.open(spark, generation_dir)


def backfill_month(messages: DataFrame, warehouse_dir: str, month: str) -> DataFrame:
    """Overwrite one raw log month; return row counts per month and topic, before and after.

    Only that month's messages are parsed. Pass only messages that the processor has already
    consumed, or it will later append them again as duplicates.
    """
    spark = messages.sparkSession
    group_columns = ["ingest_month", "kafka_topic"]
    month_messages = messages.where(in_month("arrived_at", month))
    counts_before = checkpoint_eagerly(
        RAW_CHANGE_LOG.read(spark, warehouse_dir).groupBy(*group_columns).count()
    )
    RAW_CHANGE_LOG.replace_month(
        raw_log_rows(parse_messages(month_messages)), warehouse_dir, month
    )
    return (
        RAW_CHANGE_LOG.read(spark, warehouse_dir)
        .groupBy(*group_columns)
        .agg(F.count("*").alias("rows_after"), F.max("version").alias("max_version"))
        .join(counts_before, group_columns, "left")
        .selectExpr(
            *group_columns,
            "coalesce(count, 0) AS rows_before",
            "rows_after",
            "max_version",
        )
    )


def summarize_sinks(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count rows per sink and source table. For the raw log and version tables, also report the
    distinct key count, delete count and maximum version."""
    raw_log = RAW_CHANGE_LOG.read(spark, warehouse_dir)
    versions = Warehouse.open(spark, warehouse_dir).stacked(
        TABLES, lambda _: VERSION_COLUMNS
    )
    change_stats = (
        union_by_name(
            df.selectExpr(f"'{sink}' AS sink", *ROW_KEY, "is_deleted", "version")
            for sink, df in (("raw", raw_log), ("cur", versions))
        )
        .groupBy("sink", "source_table")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("primary_key").alias("key_count"),
            F.sum("is_deleted").alias("delete_count"),
            F.max("version").alias("max_version"),
        )
    )
    processor_log_stats = (
        PROCESSOR_LOG.read(spark, warehouse_dir)
        .groupBy(
            F.expr("if(level = 'INFO', 'log_info', 'log_error') AS sink"),
            "source_table",
        )
        .agg(F.count("*").alias("row_count"))
    )
    return union_by_name([change_stats, processor_log_stats])
