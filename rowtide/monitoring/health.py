"""Health page metrics built from the raw log, the processor log and the quality results."""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.times import format_latest_event_time, millis_between
from rowtide.functions.totals import sum_counts
from rowtide.operators.frames import (
    empty,
    create_literal_df,
    combine_single_rows,
    union_by_name,
)
from rowtide.operators.ranking import get_top_n
from rowtide.quality.checks import latest_results
from rowtide.schema import LONG, TEXT
from rowtide.session import map_concurrently
from rowtide.sinks.generations import new_generation, write_and_reload
from rowtide.sinks.logs import (
    PROCESSOR_LOG,
    QUALITY_RESULTS,
    RAW_CHANGE_LOG,
    MonthlyLog,
)
from rowtide.sinks.scratch import checkpoint_eagerly

log = logging.getLogger(__name__)


def count_events(raw_log: DataFrame) -> DataFrame:
    """Count events per table and op, per table, and overall. The overall row is always present."""
    group_columns = {"grain": TEXT, "source_table": TEXT, "op": TEXT}
    grains = "'table_op', source_table, op, 'table', source_table, '', 'all', '', ''"
    counts = (
        raw_log.groupBy("source_table", "op")
        .count()
        .selectExpr(f"stack(3, {grains}) AS ({', '.join(group_columns)})", "count")
    )
    overall = create_literal_df(raw_log.sparkSession, [("all", "", "")], group_columns)
    return (
        union_by_name([counts, overall])
        .groupBy(*group_columns)
        .agg(sum_counts("count").alias("event_count"))
    )


def topic_freshness(raw_log: DataFrame) -> DataFrame:
    """Return each topic's latest event time, source commit lag and lag behind the freshest topic."""
    per_topic = raw_log.groupBy("kafka_topic").agg(
        F.count("*").alias("event_count"),
        F.max("ingested_at").alias("latest_ingested_at"),
        F.expr("timestamp_millis(nullif(max(source_ts_ms), 0)) AS latest_source_at"),
    )
    max_ingested_at = F.max("latest_ingested_at").over(Window.partitionBy())
    return per_topic.withColumns(
        {
            "source_lag_ms": millis_between("latest_source_at", "latest_ingested_at"),
            "behind_ms": millis_between("latest_ingested_at", max_ingested_at),
        }
    )


def latest_entries(processor_log: DataFrame, limit: int = 100) -> DataFrame:
    order = (
        F.desc("logged_at"),
        "kafka_topic",
        "kafka_partition",
        F.desc("kafka_offset"),
    )
    return get_top_n(processor_log.drop("context_json"), limit, *order).select(
        "list_position",
        "logged_at",
        "level",
        "component",
        "event_type",
        "source_table",
        "message",
    )


def check_health(
    spark: SparkSession, warehouse_dir: str, results: DataFrame | None = None
) -> DataFrame:
    """Return one row of health metrics. Log event counts per table and warn about missing logs.

    Failed checks are counted from `results`, which defaults to the results of all stored runs.
    """
    per_table = checkpoint_eagerly(
        _read_or_warn(spark, RAW_CHANGE_LOG, warehouse_dir)
        .groupBy("source_table")
        .agg(F.count("*").alias("events"), F.max("ingested_at").alias("ingested_at"))
    )
    # Safe to collect: the raw log only contains events for the ten known tables.
    for source_table, event_count in sorted(
        per_table.select("source_table", "events").collect()
    ):
        log.info("%s: %d raw events", source_table, event_count)
    volume = per_table.agg(
        sum_counts("events").alias("raw_events"),
        F.count("*").alias("source_tables"),
        format_latest_event_time("ingested_at").alias("latest_event"),
    )
    errors = _read_or_warn(spark, PROCESSOR_LOG, warehouse_dir).where("level = 'ERROR'")
    if results is None:
        results = _read_or_warn(spark, QUALITY_RESULTS, warehouse_dir)
    failures = results.where("status = 'FAIL'")
    return combine_single_rows(
        [
            volume,
            errors.agg(F.count("*").alias("failed_events")),
            failures.agg(F.count("*").alias("quality_failures")),
        ]
    )


def publish_page(spark: SparkSession, warehouse_dir: str, output_dir: str) -> DataFrame:
    """Write the tiles and panels of the health page, and return the tiles as one row.

    If a log is missing or unreadable, only the outputs that depend on it are left empty. Those
    outputs are logged, listed in the `unavailable` table and counted.
    """

    def refresh_output(name: str) -> tuple[DataFrame, bool]:
        table, build = outputs[name]
        try:
            if not table.exists(spark, warehouse_dir):
                raise FileNotFoundError(table.name)
            return (
                write_and_reload(
                    build(table.read(spark, warehouse_dir)), f"{generation_dir}/{name}"
                ),
                True,
            )
        except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
            log.warning("%s could not be loaded and is left empty: %s", name, error)
            return (
                write_and_reload(
                    build(empty(spark, table.columns)),
                    f"{generation_dir}/{name}",
                    "append",
                ),
                False,
            )

    outputs = _TILES | _PANELS
    with new_generation(spark, output_dir) as generation_dir:
        written = dict(zip(outputs, map_concurrently(spark, refresh_output, outputs)))
        failed = [[name] for name, (_, is_loaded) in written.items() if not is_loaded]
        write_and_reload(
            create_literal_df(spark, failed, {"output": TEXT}),
            f"{generation_dir}/unavailable",
        )
    count_aliases = zip(_PANELS, ("topic_rows", "quality_rows", "log_rows"))
    metrics = [written[name][0] for name in _TILES]
    metrics += [
        written[name][0].agg(F.count("*").alias(alias)) for name, alias in count_aliases
    ]
    return combine_single_rows(metrics).withColumn(
        "unavailable_outputs", F.lit(len(failed)).cast(LONG)
    )


def _make_tile_builder(metric_sql: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.selectExpr(metric_sql)


def _get_latest_event(raw_log: DataFrame) -> DataFrame:
    return raw_log.agg(format_latest_event_time("ingested_at").alias("latest_event"))


# Output name -> (source log, builder function).
_TILES = {
    "raw_events": (RAW_CHANGE_LOG, _make_tile_builder("count(*) AS raw_events")),
    "failed_events": (
        PROCESSOR_LOG,
        _make_tile_builder("count_if(level = 'ERROR') AS failed_events"),
    ),
    "quality_failures": (
        QUALITY_RESULTS,
        _make_tile_builder("count_if(status = 'FAIL') AS quality_failures"),
    ),
    "latest_event": (RAW_CHANGE_LOG, _get_latest_event),
}
_PANELS = {
    "topic_freshness": (RAW_CHANGE_LOG, topic_freshness),
    "recent_quality_results": (QUALITY_RESULTS, latest_results),
    "recent_processor_log": (PROCESSOR_LOG, latest_entries),
}


def _read_or_warn(
    spark: SparkSession, table: MonthlyLog, warehouse_dir: str
) -> DataFrame:
    if not table.exists(spark, warehouse_dir):
        log.warning(
            "%s has no %s; its figures are shown as empty.", warehouse_dir, table.name
        )
    return table.read(spark, warehouse_dir)
