"""Streaming ingestion of CDC messages into a warehouse, and full rebuilds by replay."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.totals import sum_counts
from rowtide.ingest.load import load_messages
from rowtide.operators.frames import create_literal_df, union_by_name
from rowtide.operators.latest import newest
from rowtide.quality import checks
from rowtide.schema import ROW_ORDER, TABLES, TEXT
from rowtide.sinks import folders
from rowtide.sinks.generations import (
    GENERATIONS_DIR,
    get_current_generation_path,
    new_generation,
)
from rowtide.sinks.loads import LoadAttempt
from rowtide.sinks.logs import DEAD_LETTERS, RAW_CHANGE_LOG
from rowtide.sinks.version_tables import create_version_tables
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, Warehouse
from rowtide.streaming.views import start_query

_STREAMED_MARKER = "_STREAMED"


def start(
    messages: DataFrame,
    warehouse_dir: str,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
    widen: bool = False,
    on_written: Callable[[str], None] = lambda sink: None,
) -> StreamingQuery:
    """Start a query that writes each delivered message exactly once, resuming from the checkpoint.

    Spark commits a batch only after all sinks are written, and retries a failed batch with the same
    messages and batch ID. The load ID is derived from the batch ID, so a retry skips the completed
    sinks and overwrites partial output in the others. By default, the checkpoint is stored inside
    the warehouse. Failed messages go to the dead-letter table. The query fails if any application
    starts a rebuild.
    """
    spark = messages.sparkSession
    generation_dir = get_current_generation_path(spark, warehouse_dir)
    generations = folders.list_folder_numbers(
        spark, f"{warehouse_dir}/{GENERATIONS_DIR}"
    )
    # Each generation has its own checkpoint, so a rebuilt warehouse starts from the beginning.
    generation = posixpath.basename(generation_dir.rstrip("/"))
    checkpoint_path = posixpath.join(
        checkpoint_dir or f"{warehouse_dir}/progress", generation
    )
    marker_path = f"{generation_dir}/{_STREAMED_MARKER}"
    if folders.exists(spark, marker_path):
        checkpoint_matches = folders.exists(spark, checkpoint_path)
    else:
        checkpoint_matches = not folders.list_folder(
            spark, f"{checkpoint_path}/commits"
        )
    if not checkpoint_matches:
        raise ValueError(
            f"{generation_dir} goes with other progress than {checkpoint_path}; using it would overwrite loads "
            "or skip messages. Give the warehouse's own progress folder, or rebuild it."
        )
    create_version_tables(spark, generation_dir)

    def raise_if_rebuild_started() -> None:
        rebuild_started = (
            folders.list_folder_numbers(spark, f"{warehouse_dir}/{GENERATIONS_DIR}")
            != generations
        )
        if (
            rebuild_started
            or get_current_generation_path(spark, warehouse_dir) != generation_dir
        ):
            raise RuntimeError(
                f"{warehouse_dir} is being rebuilt. Start again once that is done."
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        raise_if_rebuild_started()
        folders.touch(spark, marker_path)
        load_id = f"stream-{batch_id:08d}"
        # Another job may write some of this batch's dead letters between attempts.
        dead_letter_load_count = len(
            DEAD_LETTERS.load_ids(spark, generation_dir) - {load_id}
        )
        attempt = LoadAttempt(
            spark,
            generation_dir,
            load_id,
            f"widen-{widen}-letters-{dead_letter_load_count}",
        )

        def on_sink_written(sink: str) -> None:
            attempt.mark_written(sink)
            on_written(sink)
            raise_if_rebuild_started()

        load_messages(
            batch_df, generation_dir, load_id, widen, on_sink_written, attempt.written
        )

    writer = messages.writeStream.queryName(
        _get_query_name(warehouse_dir)
    ).foreachBatch(write_batch)
    return start_query(spark, writer, checkpoint_path, interval)


def stop(spark: SparkSession, warehouse_dir: str) -> None:
    """Stop this session's processor for a warehouse, if it is running."""
    for query in spark.streams.active:
        if query.name == _get_query_name(warehouse_dir):
            query.stop()


def rebuild(
    messages: DataFrame,
    warehouse_dir: str,
    checkpoint_dir: str | None = None,
    widen: bool = False,
) -> DataFrame:
    """Replay all messages into empty tables, validate them, and return metrics per source table.

    The replay writes to a new generation, so readers see the old data until the new data is
    complete. A processor started afterwards resumes where the replay ended.
    """
    spark = messages.sparkSession
    checkpoint_dir = checkpoint_dir or f"{warehouse_dir}/progress"
    stop(spark, warehouse_dir)
    with new_generation(spark, warehouse_dir) as generation_dir:
        start(messages, generation_dir, checkpoint_dir, widen=widen).awaitTermination()
        check_results = checks.run_checks(
            spark, Warehouse.open(spark, generation_dir), generation_dir
        )
    return _compute_table_metrics(spark, generation_dir, check_results)


def _get_query_name(warehouse_dir: str) -> str:
    return f"processor for {warehouse_dir.rstrip('/')}"


def _compute_table_metrics(
    spark: SparkSession, generation_dir: str, check_results: DataFrame
) -> DataFrame:
    versions = Warehouse.open(spark, generation_dir).stacked(
        TABLES, lambda _: [*ROW_ORDER, "is_deleted = 0 AS live_count"]
    )
    check_tables = create_literal_df(
        spark,
        [(check.name, check.subject.name) for check in checks.CHECKS],
        {"check_name": TEXT, "source_table": TEXT},
    )
    partial_metrics = [
        create_literal_df(
            spark, [(table.name,) for table in TABLES], {"source_table": TEXT}
        ),
        RAW_CHANGE_LOG.read(spark, generation_dir).selectExpr(
            "source_table", "1 AS raw_rows"
        ),
        newest(
            versions,
            ROW_KEY_ID_FIRST,
            ROW_ORDER,
            version_rows=F.count("*"),
            id_count=F.lit(1),
        ),
        check_results.join(check_tables, "check_name").select(
            "source_table", "failed_count"
        ),
    ]
    metric_columns = (
        "raw_rows",
        "version_rows",
        "id_count",
        "live_count",
        "failed_count",
    )
    return (
        union_by_name(partial_metrics)
        .groupBy("source_table")
        .agg(*(sum_counts(name).alias(name) for name in metric_columns))
    )
