"""Audit trails built from CDC messages, which include before images (version tables do not)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.wire import json_fields
from rowtide.history.spells import STATUS_COLUMNS
from rowtide.ingest.envelope import (
    IS_EVENT,
    SOURCE_COLUMNS,
    by_table_sql,
    get_processed_changes,
    envelope_sql,
    parse_messages,
    value_sql,
    values,
)
from rowtide.operators.frames import with_pushdown_barrier
from rowtide.operators.ordered import OrderedRows, running_max, running_sum
from rowtide.schema import CHANGE_ORDER, POSITION_KEY, STOCK_MOVEMENTS, TABLES
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, ROW_KEY


def _with_both_images(parsed: DataFrame) -> DataFrame:
    images = {
        side: json_fields(F.expr(envelope_sql(f".{side}")))
        for side in ("before", "after")
    }
    return with_pushdown_barrier(parsed, **images)


def _image_digest(side: str) -> Column:
    """Hash a row image's source columns so that images can be compared without shuffling them."""
    ordered_values = f"transform({SOURCE_COLUMNS}, name -> {side}[name])"
    return F.expr(f"unhex(sha2(to_json({ordered_values}), 256))")


def find_changed_fields(messages: DataFrame) -> DataFrame:
    """Return one row per update and field whose before and after JSON values differ."""
    updates = _with_both_images(
        parse_messages(messages).where(f"{IS_EVENT} AND op = 'u'")
    )
    changed_fields = """map_filter(
        map_zip_with(before, after, (name, old, new) -> named_struct('old', old, 'new', new)),
        (name, pair) -> pair.old IS DISTINCT FROM pair.new)"""
    return (
        updates.where("cardinality(before) > 0")
        .selectExpr(
            *POSITION_KEY,
            *ROW_KEY,
            "version",
            f"explode({changed_fields}) AS (field_name, pair)",
        )
        .selectExpr(
            *POSITION_KEY,
            "field_name",
            *ROW_KEY,
            "version",
            "pair.old.text AS old_value",
            "pair.new.text AS new_value",
        )
        .distinct()
    )


def find_before_image_mismatches(messages: DataFrame) -> DataFrame:
    """Find updates and deletes whose before image does not match the key's previous after image."""
    has_before_image = F.expr("op IN ('u', 'd') AND cardinality(before) > 0")
    changes = (
        _with_both_images(get_processed_changes(messages))
        .select(
            *POSITION_KEY,
            *ROW_KEY,
            "version",
            "is_deleted",
            F.when(has_before_image, _image_digest("before")).alias("found"),
            _image_digest("after").alias("left_behind"),
        )
        .distinct()
    )
    sort_keys_sql = ", ".join(CHANGE_ORDER)
    return (
        OrderedRows.of(changes, ROW_KEY_ID_FIRST, CHANGE_ORDER)
        .over_earlier(
            previous=running_max(f"struct({sort_keys_sql}, is_deleted, left_behind)")
        )
        .rows.where("found IS NOT NULL")
        .selectExpr(
            *POSITION_KEY,
            *ROW_KEY,
            "version",
            "previous.version AS previous_version",
            """CASE
                WHEN previous IS NULL THEN 'no_predecessor'
                WHEN previous.is_deleted != 0 THEN 'after_delete'
                WHEN previous.left_behind != found THEN 'image_mismatch'
            END AS problem""",
        )
        .where("problem IS NOT NULL")
    )


def find_republished_changes(messages: DataFrame) -> DataFrame:
    """Find changes published at multiple log positions with the same commit time and row images."""
    change_key = [*ROW_KEY_ID_FIRST, "op", "source_ts_ms", "found", "left_behind"]
    return (
        _with_both_images(get_processed_changes(messages))
        .withColumns(
            {"found": _image_digest("before"), "left_behind": _image_digest("after")}
        )
        .groupBy(*change_key)
        .agg(
            F.count_distinct(*POSITION_KEY).alias("publications"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where("publications > 1")
        .select(
            *ROW_KEY,
            "op",
            "source_ts_ms",
            "publications",
            "first_arrived_at",
            "last_arrived_at",
        )
    )


def build_order_trace(messages: DataFrame) -> DataFrame:
    """Return the changes to each order and all rows that reference it, numbered in commit order."""
    tables = [table for table in TABLES if "order_id" in table.columns]
    status_columns = {**STATUS_COLUMNS, STOCK_MOVEMENTS: "movement_type"}
    status = by_table_sql(
        {table: value_sql(name) for table, name in status_columns.items()}
    )
    events = (
        get_processed_changes(messages, *tables)
        .selectExpr(
            *values("order_id"),
            *ROW_KEY,
            "op",
            "source_ts_ms",
            f"{status} AS status",
            *POSITION_KEY,
        )
        .where("order_id IS NOT NULL")
        .distinct()
    )
    return (
        OrderedRows.of(
            events, ["order_id"], ["source_ts_ms", "source_table", *CHANGE_ORDER[1:]]
        )
        .over_earlier(
            steps_before=running_sum("1"), previous_ms=running_max("source_ts_ms")
        )
        .rows.selectExpr(
            "order_id",
            "coalesce(steps_before, 0) + 1 AS step",
            *ROW_KEY,
            "op",
            "source_ts_ms",
            "status",
            "source_ts_ms - previous_ms AS ms_since_previous",
        )
    )
