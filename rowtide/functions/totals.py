"""Sum aggregates that return zero instead of null for empty or all-null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"


def sum_money(expression: str) -> Column:
    """Sum a SQL expression exactly, using a decimal type wide enough to avoid overflow."""
    return F.expr(f"coalesce(sum(CAST({expression} AS {MONEY_TOTAL})), 0)")


def sum_counts(expression: str) -> Column:
    """Sum an integer or boolean SQL expression."""
    return F.expr(f"coalesce(sum(CAST({expression} AS bigint)), 0)")
