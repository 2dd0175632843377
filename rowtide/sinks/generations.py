"""Atomic replacement of a set of tables.

A job that replaces its output writes to `<root>/generations/<number>` and then marks that folder
complete. Readers use the latest complete generation, so they never see a mix of two runs, an
interrupted run has no visible effect, and a job can safely read the tables it replaces.
Older generations remain until the storage retention policy removes them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import map_concurrently
from rowtide.sinks import folders

GENERATIONS_DIR = "generations"


def get_current_generation_path(
    spark: SparkSession, root: str, series: str = GENERATIONS_DIR
) -> str:
    """Return the path of the latest complete generation, or `root` if there is none."""
    generation = folders.find_latest_complete(spark, f"{root}/{series}")
    return (
        root
        if generation is None
        else folders.get_numbered_path(f"{root}/{series}", generation)
    )


@contextmanager
def new_generation(
    spark: SparkSession, root: str, series: str = GENERATIONS_DIR
) -> Iterator[str]:
    """Yield a new generation path and make it the current generation if the block succeeds."""
    generation = (
        max(folders.list_folder_numbers(spark, f"{root}/{series}"), default=0) + 1
    )
    generation_dir = folders.get_numbered_path(f"{root}/{series}", generation)
    yield generation_dir
    folders.mark_complete(spark, generation_dir)


def write_and_reload(
    df: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write a DataFrame to Parquet with the given writer `options` and read it back."""
    df.write.options(**(options or {})).parquet(
        path, mode=mode, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Write the named tables as the next generation of `root` and read them back."""
    with new_generation(spark, root) as generation_dir:
        published_dfs = map_concurrently(
            spark,
            lambda name: write_and_reload(tables[name], f"{generation_dir}/{name}"),
            tables,
        )
    return dict(zip(tables, published_dfs))


def publish_single_table(df: DataFrame, root: str) -> DataFrame:
    """Write a single table as the next generation of `root` and read it back."""
    with new_generation(df.sparkSession, root) as generation_dir:
        return write_and_reload(df, generation_dir)


def read_published(spark: SparkSession, root: str, table_name: str = "") -> DataFrame:
    """Read a table from the current generation. Omit `table_name` for single-table output."""
    return spark.read.parquet(
        f"{get_current_generation_path(spark, root)}/{table_name}"
    )
