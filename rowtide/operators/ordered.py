"""Skew-tolerant running aggregates per key.

A window partitioned by key sorts all rows of a hot key in one task. This module instead
range-partitions the rows by (key, order) into evenly sized slices and runs the window within each
slice. Only the first and last key of a slice can span other slices, so each slice needs at most
two rows of partial aggregates from the others, and those are broadcast.

Slicing costs a checkpoint and two shuffles. For a stored table, which is cheap to rescan, only
the hot keys are sliced; all other keys use one shuffle and a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.operators.frames import estimate_input_bytes
from rowtide.operators.joins import lookup_join
from rowtide.sinks.scratch import checkpoint_eagerly

_SLICE_COLUMN = "_slice"

# Use one slice per core once each reaches the small size, and more if they exceed the large size.
_SMALL_SLICE_BYTES = 2**20
_LARGE_SLICE_BYTES = 32 * 2**20
# Fraction of rows sampled to detect hot keys. It only affects partitioning, never results.
_SAMPLE_FRACTION = 0.01

SortDirection = Callable[[Column], Column]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a SQL expression, with a function to merge two partial results."""

    expression: str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def of_rows(self) -> Column:
        return self.aggregate(F.expr(self.expression))


def running_max(expression: str) -> RunningAggregate:
    """Build a running maximum. Use `struct(<order>, x)` over preceding rows to get `lag(x)`."""
    return RunningAggregate(expression, F.max, F.greatest)


def running_min(expression: str) -> RunningAggregate:
    """Build a running minimum. Use `struct(<order>, x)` over following rows to get `lead(x)`."""
    return RunningAggregate(expression, F.min, F.least)


def running_sum(expression: str) -> RunningAggregate:
    return RunningAggregate(
        expression, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a total order within each key. Aggregates over an empty window frame are null."""

    _keys: Sequence[str]
    _order: Sequence[str]
    _slice_count: int
    _rows: DataFrame
    # Boundary rows: those of each slice's first and last key. They are transformed separately, so
    # computing the carry-over for a later scan does not rerun an earlier scan on all rows.
    _border: DataFrame | None
    _is_clustered: bool = False
    # Rows of non-hot keys, which need no slicing, if they were split out.
    _unsliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Range-partition `df` into slices and checkpoint them eagerly.

        If `keys` is empty, all rows form one sequence. `order` holds SQL expressions, sorted
        ascending with nulls first, that must uniquely identify each row within a key.
        """
        partitioned = df.repartitionByRange(
            _choose_num_slices(df), *keys, *map(F.expr, order)
        )
        # Range bounds are sampled. Checkpoint to keep them stable across readers and retries.
        slices = checkpoint_eagerly(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        slice_count = slices.rdd.getNumPartitions()
        boundary_rows = _border(slices, keys) if slice_count > 1 else None
        return cls(keys, order, slice_count, slices, boundary_rows)

    @classmethod
    def of_table(
        cls,
        table_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        deduplicate: Transform,
    ) -> OrderedRows:
        """Like `of(deduplicate(table_df))` for a plain table scan, but slice only the hot keys.

        `deduplicate` aggregates rows with the same `keys` and `order` values. For non-hot keys it
        shares a shuffle with the windows.
        """

        def prepare_unsliced(df: DataFrame) -> DataFrame:
            return deduplicate(df.repartition(*keys)).withColumn(
                _SLICE_COLUMN, F.lit(0)
            )

        hot_hashes = _find_hot_key_hashes(table_df, keys)
        if not hot_hashes:
            return cls(keys, order, 1, prepare_unsliced(table_df), None)
        is_hot = F.xxhash64(*keys).isin(hot_hashes)
        sliced = cls.of(deduplicate(table_df.where(is_hot)), keys, order)
        return replace(sliced, _unsliced=prepare_unsliced(table_df.where(~is_hot)))

    @property
    def rows(self) -> DataFrame:
        df = (
            self._rows
            if self._unsliced is None
            else self._rows.unionByName(self._unsliced)
        )
        return df.drop(_SLICE_COLUMN)

    def where(self, condition: str) -> OrderedRows:
        return self._then(lambda df: df.where(condition))

    def with_column(self, name: str, expression: str) -> OrderedRows:
        return self._then(lambda df: df.withColumn(name, F.expr(expression)))

    def over_earlier(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add a column per aggregate, computed over the strictly preceding rows of the same key."""
        return self._scan(aggregates, F.asc)

    def over_later(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add a column per aggregate, computed over the strictly following rows of the same key."""
        return self._scan(aggregates, F.desc)

    def _then(self, transform: Transform) -> OrderedRows:
        unsliced = None if self._unsliced is None else transform(self._unsliced)
        return replace(self._on_slices(transform), _unsliced=unsliced)

    def _on_slices(self, transform: Transform) -> OrderedRows:
        boundary_rows = None if self._border is None else transform(self._border)
        return replace(self, _rows=transform(self._rows), _border=boundary_rows)

    def _clustered(self) -> OrderedRows:
        """Repartition to one task per slice; hash partitioning would distribute slices unevenly."""
        if self._is_clustered or self._border is None:
            return self
        clustered = self._on_slices(
            lambda df: df.repartitionById(self._slice_count, _SLICE_COLUMN)
        )
        return replace(clustered, _is_clustered=True)

    def _scan(
        self, aggregates: dict[str, RunningAggregate], direction: SortDirection
    ) -> OrderedRows:
        group_keys = [*self._keys, _SLICE_COLUMN]
        slice_window = _build_preceding_window(group_keys, self._order, direction)
        local_aggs = {
            name: agg.of_rows().over(slice_window) for name, agg in aggregates.items()
        }
        scanned = self._clustered()._then(lambda df: df.withColumns(local_aggs))
        if self._border is None:
            return scanned

        cross_slice_window = _build_preceding_window(
            self._keys, [_SLICE_COLUMN], direction
        )
        partial_aggs = (agg.of_rows().alias(name) for name, agg in aggregates.items())
        carry_aggs = (
            agg.aggregate(name).over(cross_slice_window).alias(f"_{name}")
            for name, agg in aggregates.items()
        )
        carry_df = F.broadcast(
            self._border.groupBy(*group_keys)
            .agg(*partial_aggs)
            .select(*group_keys, *carry_aggs)
        )
        merged_aggs = {
            name: agg.merge(F.col(name), F.col(f"_{name}"))
            for name, agg in aggregates.items()
        }
        return scanned._on_slices(
            lambda df: lookup_join(df, carry_df, *group_keys)
            .withColumns(merged_aggs)
            .select(*df.columns)
        )


def _choose_num_slices(df: DataFrame) -> int:
    """At most `spark.sql.shuffle.partitions`, which bounds what is broadcast.

    Small input gets fewer, if the session lets small partitions be merged. Adaptive execution is
    not left to do that: it goes by compressed size, and a hot key's rows compress so well that it
    would put them back together.
    """
    spark = df.sparkSession
    max_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false":
        return max_slices
    input_bytes = estimate_input_bytes(df)
    parallelism = min(
        spark.sparkContext.defaultParallelism, input_bytes // _SMALL_SLICE_BYTES
    )
    return min(max_slices, max(1, parallelism, input_bytes // _LARGE_SLICE_BYTES))


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys too large for one slice. There are fewer such keys than slices."""
    slice_count = _choose_num_slices(df)
    if slice_count == 1:
        return []
    sampled_hashes = df.sample(_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*keys).alias("key_hash")
    )
    # The rollup's grand total row has a null hash and sorts first.
    counts = (
        sampled_hashes.rollup("key_hash").count().orderBy(F.desc("count"), "key_hash")
    )
    top_counts = dict(counts.take(slice_count))
    total = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count * slice_count > total
    ]


def _border(slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return slices
    key = F.struct(*keys)
    key_bounds = slices.groupBy(_SLICE_COLUMN).agg(
        F.array(F.min(key), F.max(key)).alias("ends")
    )
    boundary_keys = F.broadcast(key_bounds.select(_SLICE_COLUMN, F.inline("ends")))
    return lookup_join(slices, boundary_keys, *keys, _SLICE_COLUMN, how="left_semi")


def _build_preceding_window(
    keys: Sequence[str], order: Sequence[str], direction: SortDirection
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*(direction(F.expr(expression)) for expression in order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
