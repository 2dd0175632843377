"""Deduplicate to one row per key.

These operators use aggregates rather than windows. Partial aggregation runs before the shuffle, so
even a key with billions of versions or duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.frames import union_by_name
from rowtide.schema import quoted


def newest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    **extras: Column,
) -> DataFrame:
    """Return the last row per key when sorted by `order`, ascending with nulls first.

    The result has the given `columns` (all by default), followed by any extra aggregates.
    """
    return _select_row_per_key(
        "max", rows, keys, order, columns or rows.columns, extras
    )


def oldest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    **extras: Column,
) -> DataFrame:
    """Return the first row per key when sorted by `order`. See `newest` for details."""
    return _select_row_per_key(
        "min", rows, keys, order, columns or rows.columns, extras
    )


def upsert_latest(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    **extras: Column,
) -> DataFrame:
    """Upsert `changes` into `target`, which must be unique on `key`, keeping each key's latest row.

    If the changed keys are few enough to broadcast, unchanged rows are not shuffled. Extra
    aggregates are null for unchanged rows.
    """
    changed_keys = changes.select(key).distinct()
    candidates = union_by_name([target.join(changed_keys, key, "left_semi"), changes])
    unchanged = target.join(changed_keys, key, "left_anti").selectExpr(
        *map(quoted, columns)
    )
    return union_by_name(
        [unchanged, newest(candidates, [key], order, columns, **extras)]
    )


def build_sortable_struct_sql(
    columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> str:
    """Build SQL for a struct of the non-key columns that sorts by `order` first."""
    value_columns = [name for name in columns if name not in keys and name not in order]
    return f"struct({', '.join(map(quoted, [*order, *value_columns]))})"


def _select_row_per_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    extras: dict[str, Column],
) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(
        F.expr(
            f"{agg_func}({build_sortable_struct_sql(columns, keys, order)}) AS _picked"
        ),
        *(aggregate.alias(name) for name, aggregate in extras.items()),
    )
    select_exprs = [
        name if name in keys else f"_picked.{quoted(name)}" for name in columns
    ]
    return deduplicated.selectExpr(*select_exprs, *extras)
