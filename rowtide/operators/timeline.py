"""End-of-day metrics computed in a single pass over the versions.

Instead of building a snapshot for every day, compute the daily delta in each key's contribution
to a metric and take the running total. Every window runs over rows that are pre-aggregated to one
per day, so its size is bounded by the number of days rather than by data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.latest import build_sortable_struct_sql


def compute_daily_deltas(
    versions: DataFrame,
    key: str,
    day: str,
    order: Sequence[str],
    metric_exprs: Mapping[str, str],
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Compute the metric deltas for each key on each day that it has a version.

    `metric_exprs` maps each metric to SQL for a row's contribution while it is current. The row
    that is current at the end of the day is added, and the previous one is retracted. Each carries
    its own `dimensions` values. If the two cancel out, those values are set to null so that the
    next aggregation merges all such rows for a day.
    """
    contributions = versions.selectExpr(
        *dict.fromkeys([key, day, *order, *dimensions]),
        *(f"{expression} AS {name}" for name, expression in metric_exprs.items()),
    )
    preceding_window = (
        Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    )
    compared_columns = [name for name in (*dimensions, *metric_exprs) if name != key]
    is_unchanged = " AND ".join(
        f"incoming.{name} <=> outgoing.{name}" for name in compared_columns
    )
    return (
        contributions.groupBy(key, day)
        .agg(
            F.expr(
                f"max({build_sortable_struct_sql(contributions.columns, [key, day], order)}) AS best"
            )
        )
        .withColumn("outgoing", F.max("best").over(preceding_window))
        .withColumn("incoming", F.greatest("best", "outgoing"))
        .selectExpr("*", "stack(2, 1, incoming, -1, outgoing) AS (sign, row)")
        .where("row IS NOT NULL")
        .selectExpr(key, day, "sign", "row.*", f"{is_unchanged} AS cancels")
        .selectExpr(
            day,
            *(f"if(cancels, NULL, {name}) AS {name}" for name in dimensions),
            *(f"sign * {name} AS {name}" for name in metric_exprs),
        )
    )


def with_product_delta(
    deltas: DataFrame, key: str, day: str, factors: tuple[str, str], name: str
) -> DataFrame:
    """Sum the deltas per key and day, and add column `name` with the delta of the product of two
    running totals. This maintains a join incrementally, e.g. an order's flag times its payments.
    """
    metrics = [column for column in deltas.columns if column not in (key, day)]
    daily_deltas = deltas.groupBy(key, day).agg(*_build_sum_columns(metrics))
    running_window = (
        Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    )
    left_delta, right_delta = map(F.col, factors)
    left = F.sum(left_delta).over(running_window)
    right = F.sum(right_delta).over(running_window)
    return daily_deltas.withColumn(
        name, left * right - (left - left_delta) * (right - right_delta)
    )


def compute_running_totals(
    deltas: DataFrame, day: str, metrics: Sequence[str]
) -> DataFrame:
    """Return one row per day with each metric's running total up to and including that day."""
    running_window = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    daily_deltas = deltas.groupBy(day).agg(*_build_sum_columns(metrics))
    return daily_deltas.select(
        day, *(F.sum(name).over(running_window).alias(name) for name in metrics)
    )


def _build_sum_columns(metrics: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics]
