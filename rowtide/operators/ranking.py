"""Ranking operators. Both prepend a 1-based `list_position` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.ordered import OrderedRows, running_sum


def get_top_n(df: DataFrame, limit: int, *order: Column | str) -> DataFrame:
    """Return the top `limit` rows by `order`. Each task keeps only its local top `limit`."""
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(limit).select(position.alias("list_position"), "*")


def with_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number all rows in parallel by ascending SQL expressions that form a unique sort key."""
    counted = OrderedRows.of(df, [], order).over_earlier(ahead=running_sum("1")).rows
    return counted.selectExpr("coalesce(ahead, 0) + 1 AS list_position", *df.columns)
