"""Schema drift detection and schema evolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.wire import json_fields
from rowtide.ingest.envelope import (
    IS_EVENT,
    IS_PROCESSED,
    SOURCE_COLUMNS,
    decode,
    envelope_sql,
)
from rowtide.ingest.records import version_rows
from rowtide.operators.frames import union_by_name
from rowtide.operators.latest import newest
from rowtide.schema import POSITION_KEY, ROW_ORDER, TABLES, SourceTable, quoted
from rowtide.sinks.loads import LOAD_ID_COLUMN
from rowtide.sinks.version_tables import append_versions
from rowtide.sources.warehouse import (
    ROW_KEY_ID_FIRST,
    REWRITE_NOTE,
    ROW_KEY,
    StoredWarehouse,
    Warehouse,
    record_added_column,
    get_table_path,
)

# Fields whose name is empty or collides with a column name (Spark is case-insensitive) are stored
# as a JSON object in this column.
OTHER_FIELDS = "other_fields"

_RESERVED_NAMES = ("", LOAD_ID_COLUMN, REWRITE_NOTE)
_FIELD_SCHEMA = "struct<field_name:string, field_value:string>"


def build_drift_report(messages: DataFrame) -> DataFrame:
    """Count messages per table and field by drift type: 'extra', 'missing' or 'unfit' (invalid)."""
    fields_sql_by_drift_type = {
        "extra": f"array_except(map_keys(image), {SOURCE_COLUMNS})",
        "missing": f"array_except({SOURCE_COLUMNS}, map_keys(image))",
        "unfit": "unfit_fields",
    }
    tagged_fields_sql = ", ".join(
        f"transform({fields_sql}, name -> struct(name AS field_name, '{drift_type}' AS drift))"
        for drift_type, fields_sql in fields_sql_by_drift_type.items()
    )
    return (
        decode(messages)
        .where(IS_EVENT)
        .selectExpr(
            *POSITION_KEY,
            "arrived_at",
            "source_table",
            f"inline(concat({tagged_fields_sql}))",
        )
        .distinct()
        .groupBy("source_table", "field_name", "drift")
        .agg(
            F.count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
    )


def with_new_fields(decoded: DataFrame) -> DataFrame:
    """Add `other_fields`, a name-to-string map of image fields that are not in the table schema."""
    known_columns = F.expr(SOURCE_COLUMNS)
    image = F.expr(f"if(op = 'd', {envelope_sql('.before')}, {envelope_sql('.after')})")
    new_fields = F.map_filter(
        json_fields(image), lambda name, _: ~F.array_contains(known_columns, name)
    )
    string_values = F.transform_values(new_fields, lambda _, value: value["text"])
    has_new_fields = F.size(F.array_except(F.map_keys("image"), known_columns)) > 0
    return decoded.withColumn(
        OTHER_FIELDS, F.when(F.expr(IS_PROCESSED) & has_new_fields, string_values)
    )


def append_with_schema_evolution(
    decoded: DataFrame, warehouse_dir: str, load_id: str
) -> None:
    """Append the output of `with_new_fields`, adding a string column for each new field."""
    spark = decoded.sparkSession
    warehouse = StoredWarehouse(spark, warehouse_dir)
    new_fields_df = decoded.selectExpr(
        "source_table", f"explode(map_keys({OTHER_FIELDS}))"
    ).distinct()
    new_fields = sorted(new_fields_df.collect())

    def evolve_table(table: SourceTable) -> DataFrame:
        added_columns = warehouse.added_columns(table)
        used_names = {
            name.casefold()
            for name in [*_RESERVED_NAMES, *table.stored_columns, *added_columns]
        }
        for name in [
            OTHER_FIELDS,
            *(name for table_name, name in new_fields if table_name == table.name),
        ]:
            if name.casefold() not in used_names:
                record_added_column(
                    spark, get_table_path(warehouse.loads.folder, table), name
                )
                used_names.add(name.casefold())
                added_columns.append(name)
        return build_evolved_rows(decoded, table, added_columns)

    append_versions(spark, evolve_table, warehouse_dir, load_id)


def build_evolved_rows(
    decoded: DataFrame, table: SourceTable, added_columns: Sequence[str]
) -> DataFrame:
    """Build a table's version rows, populating `added_columns` from the new fields."""
    column_names = [name for name in added_columns if name != OTHER_FIELDS]
    remaining_fields = F.map_filter(
        OTHER_FIELDS, lambda name, _: ~name.isin(column_names)
    )
    columns = {name: F.col(OTHER_FIELDS)[name] for name in column_names}
    versions = version_rows(decoded, table, OTHER_FIELDS)
    return versions.withColumns({**columns, OTHER_FIELDS: F.to_json(remaining_fields)})


def current_new_values(warehouse: Warehouse) -> DataFrame:
    """Return the non-null fields outside the declared table schema for each key's current row."""

    def select_new_fields(table: SourceTable) -> DataFrame:
        versions = warehouse.versions(table)
        added_columns = sorted(
            set(versions.columns) - {*table.stored_columns, OTHER_FIELDS}
        )
        column_fields = F.array(
            *(
                F.struct(F.lit(name), quoted(name)).cast(_FIELD_SCHEMA)
                for name in added_columns
            )
        )
        remaining_fields = F.from_json(
            F.coalesce(OTHER_FIELDS, F.lit("{}")), "map<string,string>"
        )
        return versions.select(
            F.lit(table.name).alias("source_table"),
            F.col(table.key).alias("primary_key"),
            *ROW_ORDER,
            F.concat(
                column_fields,
                F.map_entries(remaining_fields).cast(f"array<{_FIELD_SCHEMA}>"),
            ).alias("fields"),
        )

    return (
        newest(
            union_by_name(map(select_new_fields, TABLES)), ROW_KEY_ID_FIRST, ROW_ORDER
        )
        .selectExpr(*ROW_KEY, "inline(fields)", "version")
        .where("field_value IS NOT NULL")
    )
