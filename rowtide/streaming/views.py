"""Base classes and helpers for streaming jobs.

Changes can arrive arbitrarily late, so no job uses a watermark. Each job produces the same result
regardless of input order, duplicates or batch boundaries, and can be restarted at any point.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.schema import LONG, POSITION_COLUMNS
from rowtide.sinks.scratch import cached
from rowtide.sinks.upserts import UpsertTable

# Columns that order the changes for a key.
RANK_COLUMNS = {"version": LONG, **POSITION_COLUMNS}

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or uses `availableNow` if none is given.

    Per-key state is too large for the heap, so the query uses RocksDB unless the session
    configures its own state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamingView(ABC):
    """A materialized view over the change stream, with its tables and checkpoint under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to call while the stream runs."""

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer that maintains the view."""

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_query(
            self.spark, self.writer(messages), f"{self.folder}/progress", interval
        )

    def follow(self, messages: DataFrame, interval: str | None = None) -> DataFrame:
        """Run until caught up or, with an interval, until stopped. Then return the result."""
        self.start(messages, interval).awaitTermination()
        return self.read()

    def table(
        self,
        name: str,
        columns: Mapping[str, str],
        *keys: str,
        searched: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", columns, keys, searched)


class TableBackedView(StreamingView):
    """A view that stores its state in tables and updates it with batch joins and aggregations.

    This covers cases that Spark's stateful operators do not support, mainly retracting a result
    that a late change invalidates.
    """

    def prepare(self) -> None:
        """Initialize any state needed before the first batch. Called on every start."""

    @abstractmethod
    def select(self, messages: DataFrame) -> DataFrame:
        """Extract the typed changes that the view needs from the messages."""

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the changes of one micro-batch. Must be idempotent."""

    def hold(self, changes: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache a micro-batch's changes while they are applied."""
        return cached(changes)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        def process_batch(changes: DataFrame, batch_id: int) -> None:
            with self.hold(changes) as cached_changes:
                self.apply(cached_changes, batch_id)

        self.prepare()
        return self.select(messages).writeStream.foreachBatch(process_batch)
