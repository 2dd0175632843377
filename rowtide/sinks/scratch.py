"""Intermediate data, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.sinks import folders
from rowtide.sinks.generations import write_and_reload


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`."""
    spark_context = spark.sparkContext
    if spark_context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and spark_context.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark_context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="rowtide-")
        )
    return spark_context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, *subdirs: str
) -> str:
    """Join `subdirs` onto `output_dir`, using a scratch directory for dry runs that omit it."""
    return "/".join([output_dir or new_scratch_dir(spark, "output"), *subdirs])


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    get_app_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table.

    Unlike a checkpoint, this allows column pruning and gives the planner accurate size
    statistics, so the table is only broadcast if it is small.
    """
    return write_and_reload(rows, new_scratch_dir(rows.sparkSession, "table"))


@contextmanager
def staged(
    rows: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, object] | None = None,
) -> Iterator[DataFrame]:
    """Like `materialized`, but as a context manager that deletes the staging table on exit."""
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "stage")
    try:
        yield write_and_reload(
            rows, staging_dir, partition_by=partition_by, options=options
        )
    finally:
        file_system, hadoop_path = folders.get_fs_and_path(spark, staging_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame until the block exits, giving the planner accurate size statistics.

    Lineage is preserved, so cached partitions are recomputed if an executor is lost.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
