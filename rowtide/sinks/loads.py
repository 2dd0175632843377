"""Loads: named appends that can span multiple tables and become visible atomically.

Each load is the innermost partition of the tables it writes to. Rerunning it overwrites only its
own partitions, so retries are idempotent. A load with multiple writes gets a begin marker before
the first and a commit marker after the last, and readers skip it until it is committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.schema import POSITION_KEY
from rowtide.sinks import folders
from rowtide.sinks.generations import get_current_generation_path

LOAD_ID_COLUMN = "load_id"

_BEGUN = "_loads/begun"
_WRITTEN = "_loads/written"
_COMMITTED = "_loads/committed"

# Dictionary encoding is disabled for these mostly unique columns. Every table uses the full list
# because options can leak between concurrent writers in the same process.
_HIGH_CARDINALITY_COLUMNS = ("before_json", "after_json", "raw_json", "context_json")


def new_load_id(prefix: str) -> str:
    """Generate a unique ID for a load that is not a retry."""
    return f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def derive_load_id(messages_df: DataFrame, prefix: str = "batch") -> str:
    """Derive a load ID from Kafka positions, so only the same messages overwrite the load."""
    position_hash = F.xxhash64(*POSITION_KEY).cast("decimal(38,0)")
    checksum = messages_df.agg(F.sum(position_hash)).first()[0] or 0
    return f"{prefix}-{int(checksum) % 2**64:016x}"


def get_load_path(folder: str, load_id: str) -> str:
    return f"{folder}/{LOAD_ID_COLUMN}={load_id}"


def append_load(
    df: DataFrame,
    path: str,
    load_id: str,
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Append a load as Parquet files, sorting within partitions to avoid a shuffle."""
    (
        df.withColumn(LOAD_ID_COLUMN, F.lit(load_id))
        .sortWithinPartitions(*partition_by, LOAD_ID_COLUMN, *sort_by)
        .write.option("partitionOverwriteMode", "dynamic")
        .options(
            **{
                f"parquet.enable.dictionary#{name}": False
                for name in _HIGH_CARDINALITY_COLUMNS
            }
        )
        .parquet(path, mode="overwrite", partitionBy=[*partition_by, LOAD_ID_COLUMN])
    )


@contextmanager
def atomically(spark: SparkSession, warehouse_dir: str, load_id: str) -> Iterator[None]:
    """Hide writes under a new `load_id` from readers until the block succeeds."""
    generation_dir = get_current_generation_path(spark, warehouse_dir)
    folders.touch(spark, f"{generation_dir}/{_BEGUN}/{load_id}")
    yield
    folders.touch(spark, f"{generation_dir}/{_COMMITTED}/{load_id}")


class LoadAttempt:
    """A load attempt that tracks the sinks written by earlier attempts with the same messages.

    `fingerprint` identifies all other inputs that determine the load's rows. Once a load has been
    attempted with a different fingerprint, none of its sinks count as `written`.
    """

    def __init__(
        self, spark: SparkSession, warehouse_dir: str, load_id: str, fingerprint: str
    ):
        attempts_dir = (
            f"{get_current_generation_path(spark, warehouse_dir)}/{_WRITTEN}/{load_id}"
        )
        self._spark = spark
        self._marks = f"{attempts_dir}/{fingerprint}"
        folders.create(spark, self._marks)
        is_unchanged = folders.list_folder(spark, attempts_dir) == [fingerprint]
        self.written = folders.list_folder(spark, self._marks) if is_unchanged else []

    def mark_written(self, sink: str) -> None:
        folders.touch(self._spark, f"{self._marks}/{sink}")


class CommittedLoads:
    """A point-in-time snapshot of a warehouse's committed loads. Later commits are not visible."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self._spark = spark
        self.folder = get_current_generation_path(spark, warehouse_dir)
        self._committed = set(folders.list_folder(spark, f"{self.folder}/{_COMMITTED}"))

    def within(self, path: str) -> list[str]:
        """Return the sorted IDs of committed loads with a partition directly under `path`."""
        partition_specs = (
            name.partition("=") for name in folders.list_folder(self._spark, path)
        )
        return [
            load_id
            for column, _, load_id in partition_specs
            if column == LOAD_ID_COLUMN and self._is_whole(load_id)
        ]

    def _is_whole(self, load_id: str) -> bool:
        begin_marker = f"{self.folder}/{_BEGUN}/{load_id}"
        return load_id in self._committed or not folders.exists(
            self._spark, begin_marker
        )
