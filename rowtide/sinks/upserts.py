"""Keyed Parquet tables that are updated by upserts in numbered steps.

Each step writes only its changed rows to a separate directory. It reads the table as of the
previous step, so rerunning a step is idempotent. Steps are periodically compacted into a
snapshot, which bounds the number of directories that a reader opens.

Files are sorted by the first key column and use small pages and a Bloom filter, so a point lookup
reads one page per key regardless of table size. Other lookup columns also get a Bloom filter, so
a point lookup on them reads only the matching row groups. Large lookups use a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.frames import empty, estimate_input_bytes, union_by_name
from rowtide.operators.joins import semi_join
from rowtide.operators.latest import newest
from rowtide.schema import LONG, to_ddl
from rowtide.sinks import folders

PAGE_ROWS = 512
_ROW_GROUP_BYTES = 32 * 2**20
# Maximum number of keys pushed down to the Parquet reader. Does not affect the result.
_MAX_PUSHDOWN_KEYS = 256
# For longer IN lists, the reader skips pages using only the list's min and max values.
_KEYS_PER_IN_LIST = 10


@dataclass(frozen=True)
class UpsertTable:
    """A table that is unique on the non-null `keys`. Steps must be consecutive, starting at 0.

    `searched` lists the columns used for point lookups in addition to the first key column.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    searched: Sequence[str] = ()
    steps_per_snapshot: int = 32

    def read(self) -> DataFrame:
        """Return the table as of its last completed step."""
        latest_step = self.last_step()
        return self.after(-1 if latest_step is None else latest_step)

    def last_step(self) -> int | None:
        return folders.find_latest_complete(self.spark, f"{self.path}/steps")

    def after(self, step: int, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the table as of `step`, optionally limited to rows matching `filter_df`.

        The snapshot is filtered during the scan and is not shuffled if `filter_df` is small.
        """
        if step < 0:
            return empty(self.spark, self.columns)
        snapshot_path, *step_paths = self._paths_until(step)
        if not step_paths:
            df = self._only(self._load(snapshot_path), filter_df)
        elif filter_df is not None and set(filter_df.columns) <= set(self.keys):
            df = self._resolved(
                self._only(self._load(snapshot_path, *step_paths), filter_df)
            )
        else:
            # A later step may have updated the filter columns, so deduplicate before filtering.
            delta_df = self._load(*step_paths)
            snapshot_df = self._only(self._load(snapshot_path), filter_df)
            unchanged_df = snapshot_df.join(delta_df, [*self.keys], "anti")
            df = union_by_name(
                [unchanged_df, self._only(self._resolved(delta_df), filter_df)]
            )
        return df.selectExpr(*self.columns)

    def written_until(self, step: int, filter_df: DataFrame) -> DataFrame:
        """Like `after`, for immutable rows. Skips deduplication, so it may return duplicates."""
        return self._only(self._load(*self._paths_until(step)), filter_df).selectExpr(
            *self.columns
        )

    def write(
        self, step: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df`, and delete the existing rows in `replacing` whose keys are not in `df`."""
        if replacing is None:
            self._store(step, df.selectExpr(*self._typed, "false AS _removed"))
            return
        incoming_df = df.selectExpr(*self.keys, f"{self._values} AS fresh")
        existing_df = replacing.selectExpr(*self.keys, f"{self._values} AS stored")
        diff_df = (
            union_by_name([incoming_df, existing_df])
            .groupBy(*self.keys)
            .agg(F.max("fresh").alias("fresh"), F.max("stored").alias("stored"))
            .where("fresh IS DISTINCT FROM stored")
            .selectExpr(*self.keys, "fresh.*", "fresh IS NULL AS _removed")
        )
        self._store(step, diff_df)

    def merge(
        self,
        step: int,
        changes_df: DataFrame,
        order: Sequence[str],
        dedup_fn: Callable[..., DataFrame] = newest,
        add: Sequence[str] = (),
    ) -> DataFrame:
        """Merge changes into the table, keeping the row per key that `dedup_fn` selects by `order`.

        Columns listed in `add` are summed instead. Returns a changelog: for each changed key,
        the new row with `sign` 1 and the previous row, if any, with `sign` -1.
        `changes_df` is read twice, so it should be cached or materialized.
        """
        dedup_cols = [name for name in self.columns if name not in add]
        sums = {name: F.expr(f"coalesce(sum({name}), 0)") for name in add}
        existing_df = self.after(step - 1, changes_df.select(*self.keys))
        df = union_by_name(
            [existing_df.selectExpr("*", f"{self._values} AS _previous"), changes_df]
        )
        merged_df = dedup_fn(
            df, self.keys, order, dedup_cols, _previous=F.max("_previous"), **sums
        )
        changed_df = merged_df.where(f"{self._values} IS DISTINCT FROM _previous")
        self._store(
            step, changed_df.selectExpr(*self._typed, "false AS _removed", "_previous")
        )
        return (
            self._load(self._step_path(step))
            .selectExpr(
                *self.keys, f"stack(2, 1, {self._values}, -1, _previous) AS (sign, row)"
            )
            .where("row IS NOT NULL")
            .select(*self.keys, "row.*", "sign")
        )

    @property
    def _filtered(self) -> list[str]:
        return [self.keys[0], *self.searched]

    @property
    def _typed(self) -> list[str]:
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]

    @property
    def _value_columns(self) -> dict[str, str]:
        return {
            name: dtype for name, dtype in self.columns.items() if name not in self.keys
        }

    @property
    def _values_type(self) -> str:
        return f"struct<{to_ddl(self._value_columns)}>"

    @property
    def _values(self) -> str:
        return f"CAST(struct({', '.join(self._value_columns)}) AS {self._values_type})"

    def _step_path(self, step: int) -> str:
        return folders.get_numbered_path(f"{self.path}/steps", step)

    def _snapshot_path(self, step: int) -> str:
        if step == 0:
            return self._step_path(0)
        return folders.get_numbered_path(f"{self.path}/snapshots", step)

    def _paths_until(self, step: int) -> list[str]:
        """Return the paths of the last snapshot before `step` and of later steps through `step`."""
        base = max(step - 1, 0) // self.steps_per_snapshot * self.steps_per_snapshot
        return [
            self._snapshot_path(base),
            *map(self._step_path, range(base + 1, step + 1)),
        ]

    def _load(self, *paths: str) -> DataFrame:
        metadata_cols = {
            "_step": LONG,
            "_removed": "boolean",
            "_previous": self._values_type,
        }
        return self.spark.read.schema(
            to_ddl({**self.columns, **metadata_cols})
        ).parquet(*paths)

    def _only(self, df: DataFrame, filter_df: DataFrame | None) -> DataFrame:
        if filter_df is None:
            return df
        pushdown_col = next(
            (name for name in self._filtered if name in filter_df.columns), None
        )
        if pushdown_col and estimate_input_bytes(filter_df) * 4 < estimate_input_bytes(
            df
        ):
            df = _push_down_key_filter(df, filter_df, pushdown_col)
        return semi_join(df, filter_df)

    def _resolved(self, df: DataFrame) -> DataFrame:
        latest_df = newest(df, self.keys, ["_step"], [*self.columns, "_removed"])
        return latest_df.where("_removed IS NOT TRUE")

    def _store(self, step: int, changed_df: DataFrame) -> None:
        step_df = changed_df.selectExpr("*", f"CAST({step} AS {LONG}) AS _step")
        self._write_sorted(step_df, self._step_path(step))
        if step > 0 and step % self.steps_per_snapshot == 0:
            self._write_sorted(self.after(step), self._snapshot_path(step))
        folders.mark_complete(self.spark, self._step_path(step))

    def _write_sorted(self, df: DataFrame, path: str) -> None:
        write_options = {
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for name in self._filtered:
            write_options[f"parquet.bloom.filter.enabled#{name}"] = True
            # The writer picks the smallest candidate filter that fits the row group's values.
            write_options[f"parquet.bloom.filter.candidates.number#{name}"] = 11
        sorted_df = df.sortWithinPartitions(self.keys[0])
        sorted_df.write.options(**write_options).parquet(path, mode="overwrite")


def _push_down_key_filter(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Push an IN predicate down to the reader if `filter_df` has few distinct `key` values."""
    values = [
        row[key]
        for row in filter_df.select(key)
        .dropna()
        .distinct()
        .take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_KEYS:
        return df
    chunks = (
        values[i : i + _KEYS_PER_IN_LIST]
        for i in range(0, len(values), _KEYS_PER_IN_LIST)
    )
    return df.where(reduce(or_, map(F.col(key).isin, chunks), F.lit(False)))
