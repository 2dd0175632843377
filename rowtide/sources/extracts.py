"""Batch extracts of source tables: one row per primary key, with source columns only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.schema import SourceTable, to_ddl


def read_extract(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    return spark.read.schema(to_ddl(table.columns)).parquet(
        f"{data_dir}/source_{table.name}.parquet"
    )
