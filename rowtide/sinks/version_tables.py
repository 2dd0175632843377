"""Writers for version tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.schema import TABLES, SourceTable
from rowtide.session import map_concurrently
from rowtide.sinks import folders
from rowtide.sinks.generations import get_current_generation_path, new_generation
from rowtide.sinks.loads import append_load
from rowtide.sources.warehouse import (
    COMPACTIONS_DIR,
    REPLACED_LOADS,
    REWRITE_NOTE,
    StoredWarehouse,
    Warehouse,
    record_added_column,
    get_table_path,
)

TableRowsProvider = Callable[[SourceTable], DataFrame]


def create_version_tables(spark: SparkSession, warehouse_dir: str) -> None:
    """Ensure that all ten tables exist, so that they can be read before their first load."""
    generation_dir = get_current_generation_path(spark, warehouse_dir)
    for table in TABLES:
        folders.create(spark, get_table_path(generation_dir, table))


def append_versions(
    spark: SparkSession,
    get_rows: TableRowsProvider,
    warehouse_dir: str,
    load_id: str,
    tables: Sequence[SourceTable] = TABLES,
) -> None:
    """Append one load to each table, in files sorted by primary key and version."""
    generation_dir = get_current_generation_path(spark, warehouse_dir)
    map_concurrently(
        spark,
        lambda table: _append_table_load(
            get_rows(table), table, generation_dir, load_id
        ),
        tables,
    )


def replace_versions(
    spark: SparkSession,
    get_rows: TableRowsProvider,
    snapshot: StoredWarehouse,
    load_id: str,
) -> Warehouse:
    """Atomically replace the data that `snapshot` covers in all ten tables.

    Readers see the old data until the commit. Loads committed after `snapshot` was opened are
    preserved, so ingestion can run concurrently. Returns only the rows written by this call,
    read back from storage, including `REWRITE_NOTE` if the input had that column.
    """
    with new_generation(
        spark, snapshot.loads.folder, COMPACTIONS_DIR
    ) as generation_dir:

        def rewrite_table(table: SourceTable) -> DataFrame:
            path = get_table_path(generation_dir, table)
            folders.write_json(
                spark, f"{path}/{REPLACED_LOADS}", snapshot.loads_of(table)
            )
            df = get_rows(table)
            _append_table_load(df, table, generation_dir, load_id)
            for name in set(df.columns) - {*table.stored_columns, REWRITE_NOTE}:
                record_added_column(
                    spark, get_table_path(snapshot.loads.folder, table), name
                )
            return spark.read.schema(df.schema).parquet(path, recursiveFileLookup=True)

        written_dfs = dict(zip(TABLES, map_concurrently(spark, rewrite_table, TABLES)))
    return Warehouse(written_dfs.__getitem__)


def _append_table_load(
    df: DataFrame, table: SourceTable, base_dir: str, load_id: str
) -> None:
    append_load(
        df, get_table_path(base_dir, table), load_id, sort_by=[table.key, "version"]
    )
