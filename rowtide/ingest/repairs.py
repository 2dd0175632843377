"""Automatic repairs for failed messages. A repair is applied only when it is unambiguous.

    table_case   the table name has the wrong case, e.g. 'ORDERS' instead of 'orders'
    key          the primary key is missing or null in the row image but present in the message key
    values       amounts such as '$11.20', '1,234.50' or '5,60'; timestamps with no time zone, or
                 day-first with a day above 12. The source stores its timestamps in UTC.

A repaired envelope lists its repairs in a `repairs` field, so the raw log shows it was modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.ingest.envelope import (
    KEY_COLUMN,
    SOURCE_COLUMNS,
    envelope_sql,
    parse_messages,
)
from rowtide.schema import COLUMN_TYPES, MONEY, TIME
from rowtide.sources.messages import MESSAGE_COLUMNS

_FIELD_MAP_TYPE = "map<string,variant>"

# Currency symbols and their codes.
_CURRENCIES = {"$": "USD", "€": "EUR", "£": "GBP"}

# Regex (pattern, replacement) pairs per data type, applied in order.
_NORMALIZATION_RULES = {
    MONEY: (
        (r"(?<=\d),(?=\d{3}(,\d{3})*\.\d+$)", ""),
        (r"^(-?\d+),(\d\d?)$", "$1.$2"),
    ),
    TIME: (
        (r"^(1[3-9]|2\d|3[01])/(\d\d)/(\d{4}) ", "$3-$2-$1T"),
        (r"^(\d{4}-\d\d-\d\d) (?=\d)", "$1T"),
        (r"^(\d{4}-\d\d-\d\dT[\d:.]+)$", "$1Z"),
    ),
}


def repair(messages: DataFrame) -> DataFrame:
    """Return only the repairable messages, rewritten, with the applied fixes in `repairs`."""
    parsed = (
        parse_messages(messages)
        .where("image IS NOT NULL")
        .withColumnRenamed("source_table", "sent_table")
        .selectExpr(
            *MESSAGE_COLUMNS,
            "image",
            "sent_table",
            "lower(sent_table) AS source_table",
            "if(op = 'd', 'before', 'after') AS side",
            f"{envelope_sql('', _FIELD_MAP_TYPE)} AS envelope",
            f"try_cast(try_parse_json(message_key) AS {_FIELD_MAP_TYPE}) AS key_fields",
        )
        .selectExpr(
            "*", f"{KEY_COLUMN} AS key_column", f"{SOURCE_COLUMNS} AS source_columns"
        )
        .where("key_column IS NOT NULL")
    )
    patched = parsed.withColumns(
        {"key_patch": _build_key_patch(), "value_patch": _build_value_patch()}
    )
    repairs = F.expr("""concat_ws(',',
            if(sent_table != source_table, 'table_case', NULL),
            if(cardinality(key_patch) > 0, 'key', NULL),
            if(cardinality(value_patch) > 0, 'values', NULL))""")
    return (
        patched.withColumn("repairs", repairs)
        .withColumn("message_value", _rewrite_envelope())
        .where("repairs != ''")
        .selectExpr(*MESSAGE_COLUMNS, "repairs")
    )


def _build_key_patch() -> Column:
    key_fields = (
        f"coalesce(try_cast(key_fields['payload'] AS {_FIELD_MAP_TYPE}), key_fields)"
    )
    return F.expr(
        f"""map_filter({key_fields}, (name, id) ->
            name = key_column AND image[name] IS NULL AND CAST(id AS string) IS NOT NULL)"""
    )


def _strip_currency_symbol(amount: Column) -> Column:
    """Strip a leading currency symbol unless it conflicts with the row's `currency`."""
    row_currency = F.col("image")["currency"]
    for symbol, code in _CURRENCIES.items():
        replacement = F.when(row_currency != code, "$0").otherwise("$1")
        amount = F.regexp_replace(
            amount, F.lit(rf"^(-?)[{symbol}] ?(?=\d)"), replacement
        )
    return amount


def _build_value_patch() -> Column:
    def normalize_value(name: Column, value: Column) -> Column:
        candidates = []
        for data_type, rules in _NORMALIZATION_RULES.items():
            names = [
                column
                for column, column_type in COLUMN_TYPES.items()
                if column_type == data_type
            ]
            normalized = _strip_currency_symbol(value) if data_type == MONEY else value
            for pattern, replacement in rules:
                normalized = F.regexp_replace(normalized, pattern, replacement)
            candidates.append(F.when(name.isin(names), normalized))
        return F.coalesce(*candidates)

    def is_changed(name: Column, value: Column) -> Column:
        return F.array_contains("source_columns", name) & (
            value != F.col("image")[name]
        )

    changed = F.map_filter(F.transform_values("image", normalize_value), is_changed)
    return F.transform_values(changed, lambda _, value: value.cast("variant"))


def _rewrite_envelope() -> Column:
    envelope = F.col("envelope")
    image = envelope[F.col("side")].try_cast(_FIELD_MAP_TYPE)
    image = _apply_patch(_apply_patch(image, F.col("key_patch")), F.col("value_patch"))
    table_patch = F.create_map(F.lit("table"), F.col("source_table").cast("variant"))
    source = _apply_patch(envelope["source"].try_cast(_FIELD_MAP_TYPE), table_patch)
    envelope_patch = F.create_map(
        "side", F.to_variant_object(image), F.lit("source"), F.to_variant_object(source)
    )
    repairs_field = F.create_map(F.lit("repairs"), F.col("repairs").cast("variant"))
    return F.to_json(
        _apply_patch(envelope, F.map_concat(envelope_patch, repairs_field))
    )


def _apply_patch(fields: Column, patch: Column) -> Column:
    """Merge `patch` into `fields`, preferring patch values. A null map is treated as empty."""
    empty_map = F.expr(f"CAST(map() AS {_FIELD_MAP_TYPE})")
    return F.map_zip_with(
        F.coalesce(fields, empty_map),
        F.coalesce(patch, empty_map),
        lambda _, old, new: F.coalesce(new, old),
    )
