"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.schema import to_ddl, quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def empty(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of literals, such as rule names, without a Python worker."""
    records_json = json.dumps([dict(zip(columns, row)) for row in rows])
    literal = F.from_json(F.lit(records_json), f"array<struct<{to_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that predicate pushdown cannot cause them to be recomputed.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    re-evaluates them for every reference. It does not do this for a generator.
    """
    fields = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the planner's estimate of total input size. Unknown sizes count as very large."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def spread(df: DataFrame, bytes_per_task: int = 512 * 2**10) -> DataFrame:
    """Repartition before CPU-bound work if the scan would leave most cores idle.

    Skip the shuffle if the input already has enough partitions or is too small to benefit.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, estimate_input_bytes(df) // bytes_per_task)
    needs_repartition = num_tasks > 2 and num_tasks > 2 * df.rdd.getNumPartitions()
    return df.repartition(num_tasks) if needs_repartition else df
