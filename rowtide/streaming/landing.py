"""Deduplication of an at-least-once message stream into a landing table."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import utc_date
from rowtide.operators.frames import estimate_input_bytes
from rowtide.operators.joins import semi_join
from rowtide.schema import POSITION_KEY, to_ddl
from rowtide.session import overridden
from rowtide.sinks import folders
from rowtide.sinks.loads import append_load, new_load_id
from rowtide.sinks.scratch import staged
from rowtide.sources.messages import MESSAGE_COLUMNS, get_messages_path, read_messages
from rowtide.streaming.views import TableBackedView

_POSITION_KEY_BY_SELECTIVITY = list(reversed(POSITION_KEY))
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STORED_BYTES_PER_TASK = 2**25


class LandingTable(TableBackedView):
    """Appends the first delivery of each Kafka position. Any other job can use it as input.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Batches are
    deduplicated against the table instead: a duplicate has the same `arrived_at` as its original,
    so only the batch's date partitions and time range are scanned. This also makes retries
    idempotent.
    """

    def prepare(self) -> None:
        folders.create(self.spark, get_messages_path(self.folder))

    def select(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.withColumn("arrival_date", utc_date("arrived_at"))

    def hold(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Stage full payloads in Parquet. If cached, a task would read all input uncompressed."""
        return staged(
            batch_df, options={"parquet.enable.dictionary#message_value": False}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        path = get_messages_path(self.folder)
        arrival_us = F.unix_micros("arrived_at")
        dates, min_us, max_us = batch_df.agg(
            F.collect_set("arrival_date"), F.min(arrival_us), F.max(arrival_us)
        ).first()
        partition_paths = [f"{path}/arrival_date={date}" for date in dates]
        existing_paths = [p for p in partition_paths if folders.exists(self.spark, p)]

        new_df = batch_df.distinct()
        if existing_paths:
            reader = self.spark.read.schema(to_ddl(MESSAGE_COLUMNS))
            existing_df = reader.parquet(
                *existing_paths, recursiveFileLookup=True
            ).where(
                f"arrived_at BETWEEN timestamp_micros({min_us}) AND timestamp_micros({max_us})"
            )
            duplicates_df = semi_join(
                existing_df, batch_df.select(*_POSITION_KEY_BY_SELECTIVITY)
            )
            new_df = new_df.join(
                duplicates_df, _POSITION_KEY_BY_SELECTIVITY, "left_anti"
            )
        session = batch_df.sparkSession
        min_partitions = math.ceil(
            estimate_input_bytes(batch_df) / _STORED_BYTES_PER_TASK
        )
        num_partitions = max(
            min_partitions, int(session.conf.get(_SHUFFLE_PARTITIONS_CONF))
        )
        with overridden(session, {_SHUFFLE_PARTITIONS_CONF: str(num_partitions)}):
            append_load(
                new_df,
                path,
                new_load_id(f"batch-{batch_id}"),
                POSITION_KEY,
                ["arrival_date"],
            )

    def read(self) -> DataFrame:
        return read_messages(self.spark, self.folder)
