"""Readers and views for the version tables.

A version table is append-only and has multiple rows per primary key. A key's *current* row is its
latest one. It is *live* unless it is a hard delete, and *visible* if it is not soft-deleted either.
Deletes are filtered only after selecting the latest row; otherwise an older version of a deleted
row would be returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from rowtide.operators.frames import empty, union_by_name
from rowtide.operators.latest import newest, upsert_latest
from rowtide.schema import ROW_ORDER, TEXT, SourceTable, to_ddl
from rowtide.session import map_concurrently
from rowtide.sinks import folders
from rowtide.sinks.generations import get_current_generation_path
from rowtide.sinks.loads import LOAD_ID_COLUMN, CommittedLoads, get_load_path
from rowtide.sinks.scratch import materialized

# Composite key that identifies a row across tables.
ROW_KEY = ("source_table", "primary_key")
# The same key for grouping and joining. Sorts are fast only with a high-cardinality first column.
ROW_KEY_ID_FIRST = ("primary_key", "source_table")

# Compactions and merges replace the version tables and leave the adjacent logs unchanged.
COMPACTIONS_DIR = "compactions"
# ID of the load written by a compaction or merge, which has one row per primary key.
COMPACTED = "compacted"
# Manifest of the loads superseded by a rewritten table. All other loads are still read.
REPLACED_LOADS = "_replaced_loads"
# Audit column for what a compaction or merge did to a row. Stored for reports, hidden from views.
REWRITE_NOTE = "_rewrite_note"

_ADDED_COLUMNS = "_added_columns"


def get_table_path(base_dir: str, table: SourceTable) -> str:
    return f"{base_dir}/cur_{table.name}.parquet"


def record_added_column(spark: SparkSession, path: str, name: str) -> None:
    """Record a new string column in a marker file, so readers need not scan every file footer."""
    marker_path = f"{path}/{_ADDED_COLUMNS}/{hashlib.sha256(name.encode()).hexdigest()}"
    if (
        not folders.exists(spark, marker_path)
        or folders.read_json(spark, marker_path) is None
    ):
        folders.write_json(spark, marker_path, name)


class Warehouse:
    """A set of version tables. Each table's files are listed once, so reads are consistent.

    Views take the columns to select in addition to the primary key, and shuffle no others. If no
    columns are given, they return all source columns.
    """

    def __init__(self, load_table: Callable[[SourceTable], DataFrame]):
        self.versions = cache(load_table)

    @staticmethod
    def open(spark: SparkSession, warehouse_dir: str) -> Warehouse:
        return StoredWarehouse(spark, warehouse_dir)

    @staticmethod
    def of_current_rows(current_dfs: Mapping[SourceTable, DataFrame]) -> Warehouse:
        return ResolvedWarehouse(current_dfs.__getitem__)

    @staticmethod
    def without_rows(spark: SparkSession) -> Warehouse:
        return ResolvedWarehouse(lambda table: empty(spark, table.stored_columns))

    def current(self, table: SourceTable, *columns: str) -> DataFrame:
        """Return the latest row per primary key, including deletes."""
        return self._newest(table, _get_columns_with_key(table, columns), [])

    def merged(
        self, table: SourceTable, *incoming_dfs: DataFrame, **aggs: Column
    ) -> DataFrame:
        """Return the latest row per key across existing and incoming rows, with all columns.

        `aggs` are computed over all rows of a key. They are null if it has only a compacted row.
        """
        return self._newest(table, self.versions(table).columns, incoming_dfs, **aggs)

    def live(self, table: SourceTable, *columns: str) -> DataFrame:
        """Return the current rows, excluding hard deletes."""
        output_cols = _get_columns_with_key(table, columns)
        current_df = self.current(table, *output_cols, "is_deleted")
        return current_df.where("is_deleted = 0").selectExpr(*output_cols)

    def visible(self, table: SourceTable, *columns: str) -> DataFrame:
        """Return the current rows, excluding both hard and soft deletes."""
        output_cols = _get_columns_with_key(table, columns)
        if not table.soft_deletes:
            return self.live(table, *output_cols)
        live_df = self.live(table, *output_cols, "deleted_at")
        return live_df.where("deleted_at IS NULL").selectExpr(*output_cols)

    def history(self, table: SourceTable, *expressions: str) -> DataFrame:
        """Select SQL `expressions` from the last row written for each primary key and `version`."""
        versions_df = self.versions(table).selectExpr(
            table.key, *ROW_ORDER, *expressions
        )
        return deduplicate_versions(versions_df, [table.key])

    def stacked(
        self,
        tables: Iterable[SourceTable],
        get_expressions: Callable[[SourceTable], Sequence[str]],
    ) -> DataFrame:
        """Union all versions of multiple tables, so they can be processed in a single shuffle.

        The result has `source_table`, `primary_key` and each table's SQL expressions.
        """
        return union_by_name(
            self.versions(table).selectExpr(
                f"'{table.name}' AS source_table",
                f"{table.key} AS primary_key",
                *get_expressions(table),
            )
            for table in tables
        )

    def resolved(self, tables: Sequence[SourceTable]) -> Warehouse:
        """Materialize each table's current rows once, for jobs that build multiple outputs."""
        current_dfs = [self.current(table, *table.stored_columns) for table in tables]
        materialized_dfs = map_concurrently(
            current_dfs[0].sparkSession, materialized, current_dfs
        )
        return Warehouse.of_current_rows(dict(zip(tables, materialized_dfs)))

    def _newest(
        self,
        table: SourceTable,
        columns: Sequence[str],
        incoming_dfs: Sequence[DataFrame],
        **aggs: Column,
    ) -> DataFrame:
        versions_df = union_by_name([self.versions(table), *incoming_dfs])
        return newest(versions_df, [table.key], ROW_ORDER, columns, **aggs)


class ResolvedWarehouse(Warehouse):
    """A warehouse whose tables are already deduplicated to one row per primary key."""

    def current(self, table: SourceTable, *columns: str) -> DataFrame:
        return self.versions(table).selectExpr(*_get_columns_with_key(table, columns))


class StoredWarehouse(Warehouse):
    """A snapshot of a warehouse directory, limited to loads committed before it was opened."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        super().__init__(lambda table: self._read(table, self._paths(table)))
        self._spark = spark
        self.loads = CommittedLoads(spark, warehouse_dir)
        self._replacement = get_current_generation_path(
            spark, self.loads.folder, COMPACTIONS_DIR
        )
        self.loads_of = cache(
            lambda table: self.loads.within(get_table_path(self.loads.folder, table))
        )
        self._paths = cache(self._list_paths)
        self._split = cache(self._split_at_compaction)

    def added_columns(self, table: SourceTable) -> list[str]:
        """Return the string columns added to a table through schema evolution."""
        marker_dir = f"{get_table_path(self.loads.folder, table)}/{_ADDED_COLUMNS}"
        paths = [
            f"{marker_dir}/{name}"
            for name in folders.list_folder(self._spark, marker_dir)
        ]
        return sorted(
            filter(None, (folders.read_json(self._spark, path) for path in paths))
        )

    def _newest(
        self,
        table: SourceTable,
        columns: Sequence[str],
        incoming_dfs: Sequence[DataFrame],
        **aggs: Column,
    ) -> DataFrame:
        """Return the latest rows. In a compacted table, deduplicate only keys with later rows."""
        compacted_df, delta_df = self._split(table)
        if compacted_df is None:
            return super()._newest(table, columns, incoming_dfs, **aggs)
        changes_df = union_by_name([delta_df, *incoming_dfs])
        return upsert_latest(
            compacted_df, changes_df, table.key, ROW_ORDER, columns, **aggs
        )

    def _split_at_compaction(
        self, table: SourceTable
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return a table's compacted rows (or None) and its uncompacted rows."""
        compacted_path = get_load_path(
            get_table_path(self._replacement, table), COMPACTED
        )
        if compacted_path not in self._paths(table):
            return None, self.versions(table)
        delta_paths = [path for path in self._paths(table) if path != compacted_path]
        return self._read(table, [compacted_path]), self._read(table, delta_paths)

    def _list_paths(self, table: SourceTable) -> list[str]:
        path = get_table_path(self.loads.folder, table)
        load_ids = self.loads_of(table)
        if self._replacement != self.loads.folder:
            rewrite_path = get_table_path(self._replacement, table)
            replaced_ids = set(
                folders.read_json(self._spark, f"{rewrite_path}/{REPLACED_LOADS}")
            )
            return [
                *(
                    get_load_path(rewrite_path, name)
                    for name in self.loads.within(rewrite_path)
                ),
                *(
                    get_load_path(path, name)
                    for name in load_ids
                    if name not in replaced_ids
                ),
            ]
        if folders.is_file(self._spark, path) or not folders.exists(self._spark, path):
            return [path]
        names = folders.list_folder(self._spark, path)
        seed_paths = [
            f"{path}/{name}"
            for name in names
            if not name.startswith((".", "_", f"{LOAD_ID_COLUMN}="))
        ]
        return [*seed_paths, *(get_load_path(path, name) for name in load_ids)]

    def _read(self, table: SourceTable, paths: Sequence[str]) -> DataFrame:
        columns = {
            **table.stored_columns,
            **dict.fromkeys(self.added_columns(table), TEXT),
        }
        if not paths:
            return empty(self._spark, columns)
        return self._spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )


def deduplicate_versions(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest row per key and version, and drop the tie-breaker columns."""
    tie_breakers = ROW_ORDER[1:]
    return newest(versions_df, [*keys, "version"], tie_breakers).drop(*tie_breakers)


def _get_columns_with_key(table: SourceTable, columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([table.key, *(columns or table.columns)]))
