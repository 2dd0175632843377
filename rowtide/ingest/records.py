"""Build raw log, version table and processor log rows from decoded messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.functions.times import utc_month
from rowtide.ingest.envelope import (
    APPLIED_TO,
    IS_EVENT,
    IS_PROCESSED,
    TOPIC_TABLE,
    values,
    with_json_texts,
)
from rowtide.schema import POSITION_KEY, VERSION_COLUMNS, SourceTable
from rowtide.sinks.logs import RAW_CHANGE_LOG

# Decoded columns required to build each sink's rows.
VERSION_INPUTS = (
    APPLIED_TO,
    "source_table",
    "reason",
    "image",
    *VERSION_COLUMNS,
    *POSITION_KEY,
)
LOG_INPUTS = (
    "arrived_at",
    "outcome",
    "reason",
    "source_table",
    "primary_key",
    "op",
    *POSITION_KEY,
)
RAW_INPUTS = (
    "parse_fault",
    "before_json",
    "after_json",
    "raw_json",
    "source_table",
    "primary_key",
    "op",
    "event_ts_ms",
    "source_ts_ms",
    "snapshot",
    *VERSION_COLUMNS,
    *POSITION_KEY,
)


def raw_log_rows(parsed: DataFrame) -> DataFrame:
    """Build an audit log row for each delivery that identifies a table and key, applied or not."""
    messages_with_json = (
        parsed if "raw_json" in parsed.columns else with_json_texts(parsed)
    )
    return (
        messages_with_json.where(IS_EVENT)
        .withColumn("ingest_month", utc_month("ingested_at"))
        .selectExpr(*RAW_CHANGE_LOG.columns)
    )


def version_rows(decoded: DataFrame, table: SourceTable, *more: str) -> DataFrame:
    """Build version rows from a table's processed messages, plus any SQL expressions in `more`."""
    return decoded.where(f"{APPLIED_TO} = '{table.name}'").selectExpr(
        *values(*table.columns), *VERSION_COLUMNS, *POSITION_KEY, *more
    )


def build_processor_log_rows(decoded: DataFrame) -> DataFrame:
    """Build an INFO row for each processed delivery and an ERROR row for each failed one."""
    return decoded.where("outcome != 'skipped'").selectExpr(
        "arrived_at AS logged_at",
        f"if({IS_PROCESSED}, 'INFO', 'ERROR') AS level",
        "'stream_processor' AS component",
        f"if({IS_PROCESSED}, 'cdc_event_processed', 'cdc_event_failed') AS event_type",
        f"if({IS_PROCESSED}, source_table, {TOPIC_TABLE}) AS source_table",
        f"""CASE
            WHEN {IS_PROCESSED} THEN concat_ws(' ', op, source_table, primary_key)
            WHEN reason = 'no_key' THEN 'Unable to resolve primary key for ' || source_table
            ELSE reason
        END AS message""",
        *POSITION_KEY,
        """to_json(struct(
            kafka_offset AS offset, kafka_partition AS partition, kafka_topic AS topic
        )) AS context_json""",
    )
