"""Append-only warehouse log tables.

A month partition is rewritten by adding a load that lists the loads it replaces. Readers switch to
it on commit, so a rewrite can safely fail at any point, and concurrent loads are preserved.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import in_month, utc_month
from rowtide.operators.frames import empty, estimate_input_bytes
from rowtide.schema import (
    INTEGER,
    LONG,
    POSITION_KEY,
    POSITION_COLUMNS,
    TEXT,
    TIME,
    to_ddl,
)
from rowtide.session import map_concurrently
from rowtide.sinks import folders
from rowtide.sinks.generations import get_current_generation_path
from rowtide.sinks.loads import (
    LOAD_ID_COLUMN,
    CommittedLoads,
    append_load,
    atomically,
    get_load_path,
    new_load_id,
)
from rowtide.sinks.scratch import staged

log = logging.getLogger(__name__)

_REWRITE = "rewrite"
_REPLACED_LOADS = "_replaced_loads"


@dataclass(frozen=True)
class MonthlyLog:
    """A log table partitioned by the UTC month of its time column."""

    name: str
    columns: Mapping[str, str]
    time_column: str
    month_column: str
    sort_by: tuple[str, ...]

    def path(self, spark: SparkSession, warehouse_dir: str) -> str:
        return f"{get_current_generation_path(spark, warehouse_dir)}/{self.name}"

    def exists(self, spark: SparkSession, warehouse_dir: str) -> bool:
        return folders.exists(spark, self.path(spark, warehouse_dir))

    def load_ids(self, spark: SparkSession, warehouse_dir: str) -> set[str]:
        """Return the IDs of committed loads across all month partitions."""
        loads = CommittedLoads(spark, warehouse_dir)
        month_dirs = self._month_folders(spark, loads).values()
        return {
            load_id for month_dir in month_dirs for load_id in loads.within(month_dir)
        }

    def read(
        self, spark: SparkSession, warehouse_dir: str, load_id: str | None = None
    ) -> DataFrame:
        """Read the full log or a single load. The result is empty if the log does not exist."""
        return self.read_loads(spark, CommittedLoads(spark, warehouse_dir), load_id)

    def read_loads(
        self, spark: SparkSession, loads: CommittedLoads, load_id: str | None = None
    ) -> DataFrame:
        """Like `read`, but as of the given `loads` snapshot."""
        paths = []
        for month_dir in self._month_folders(spark, loads).values():
            committed_ids = loads.within(month_dir)
            if load_id is None:
                paths += _list_active_paths(spark, month_dir, committed_ids)
            else:
                paths += [
                    get_load_path(month_dir, encoded_id)
                    for encoded_id in committed_ids
                    if unquote(encoded_id) == load_id
                ]
        return self._scan(spark, loads, paths)

    def append(self, df: DataFrame, warehouse_dir: str, load_id: str) -> None:
        path = self.path(df.sparkSession, warehouse_dir)
        with_month_df = df.selectExpr(*self.columns).withColumn(
            self.month_column, utc_month(self.time_column)
        )
        append_load(with_month_df, path, load_id, self.sort_by, [self.month_column])

    def replace_month(self, df: DataFrame, warehouse_dir: str, month: str) -> None:
        """Replace a month partition with the rows of `df` that fall in that month, if any."""
        month_df = df.selectExpr(*self.columns).where(in_month(self.time_column, month))
        loads = CommittedLoads(df.sparkSession, warehouse_dir)
        month_dir = f"{loads.folder}/{self.name}/{self.month_column}={month}"
        replaced_ids = loads.within(month_dir)
        with staged(month_df) as staged_df:
            if staged_df.isEmpty():
                log.warning(
                    "No rows for %s were given; %s keeps what it has.", month, self.name
                )
            else:
                self._rewrite(staged_df, loads.folder, month_dir, replaced_ids)

    def consolidate(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        file_bytes: int = 2**28,
        on_written: Callable[[], None] = lambda: None,
        file_rows: int = 2**20,
    ) -> list[tuple[str, int, int]]:
        """Compact and sort each month partition that has more files than its size requires.

        Each file is processed by one task, so it targets at most `file_bytes` bytes and
        `file_rows` rows. Months are compacted concurrently.

        Returns `(month, files_before, files_after)` for each month. `on_written` is called under
        a lock after a month is written and before it is committed.
        """
        loads = CommittedLoads(spark, warehouse_dir)
        callback_lock = Lock()
        month_dirs = self._month_folders(spark, loads)

        def notify_written() -> None:
            with callback_lock:
                on_written()

        def compact_month(month: str) -> tuple[str, int, int]:
            month_dir = month_dirs[month]
            replaced_ids = loads.within(month_dir)
            df = self._scan(
                spark, loads, _list_active_paths(spark, month_dir, replaced_ids)
            )
            files_before = len(df.inputFiles())
            target_files = math.ceil(estimate_input_bytes(df) / file_bytes)
            if files_before > target_files:
                target_files = max(target_files, math.ceil(df.count() / file_rows))
            if files_before > target_files:
                repartitioned_df = df.repartitionByRange(target_files, *self.sort_by)
                path = self._rewrite(
                    repartitioned_df,
                    loads.folder,
                    month_dir,
                    replaced_ids,
                    notify_written,
                )
                df = self._scan(spark, loads, [path])
            return month, files_before, len(df.inputFiles())

        return map_concurrently(spark, compact_month, month_dirs)

    def _rewrite(
        self,
        df: DataFrame,
        warehouse_dir: str,
        month_dir: str,
        replaced_ids: Sequence[str],
        on_written: Callable[[], None] = lambda: None,
    ) -> str:
        # A later rewrite replaces more loads, so its load ID sorts last.
        load_id = new_load_id(f"{_REWRITE}-{len(replaced_ids):08d}")
        path = get_load_path(month_dir, load_id)
        with atomically(df.sparkSession, warehouse_dir, load_id):
            self.append(df, warehouse_dir, load_id)
            folders.write_json(
                df.sparkSession, f"{path}/{_REPLACED_LOADS}", replaced_ids
            )
            on_written()
        return path

    def _month_folders(
        self, spark: SparkSession, loads: CommittedLoads
    ) -> dict[str, str]:
        path = f"{loads.folder}/{self.name}"
        prefix = f"{self.month_column}="
        partition_names = [
            name for name in folders.list_folder(spark, path) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{path}/{name}" for name in partition_names}

    def _scan(
        self, spark: SparkSession, loads: CommittedLoads, paths: Sequence[str]
    ) -> DataFrame:
        if not paths:
            return empty(spark, self.columns)
        reader = spark.read.schema(
            to_ddl({**self.columns, self.month_column: TEXT, LOAD_ID_COLUMN: TEXT})
        )
        df = reader.option("basePath", f"{loads.folder}/{self.name}").parquet(*paths)
        return df.selectExpr(*self.columns)


def _list_active_paths(
    spark: SparkSession, month_dir: str, load_ids: Sequence[str]
) -> list[str]:
    """Return the paths of a month's latest rewrite and of the loads it does not replace."""
    rewrite_ids = [
        load_id for load_id in load_ids if load_id.startswith(f"{_REWRITE}-")
    ]
    replaced_ids = set(rewrite_ids[:-1])
    if rewrite_ids:
        manifest_path = f"{get_load_path(month_dir, rewrite_ids[-1])}/{_REPLACED_LOADS}"
        replaced_ids.update(folders.read_json(spark, manifest_path))
    return [
        get_load_path(month_dir, load_id)
        for load_id in load_ids
        if load_id not in replaced_ids
    ]


RAW_CHANGE_LOG = MonthlyLog(
    "raw_change_log",
    {
        "ingested_at": TIME,
        "ingest_month": TEXT,
        "source_table": TEXT,
        "primary_key": TEXT,
        "op": TEXT,
        "event_ts_ms": LONG,
        "source_ts_ms": LONG,
        **POSITION_COLUMNS,
        "snapshot": TEXT,
        "version": LONG,
        "is_deleted": INTEGER,
        "before_json": TEXT,
        "after_json": TEXT,
        "raw_json": TEXT,
    },
    time_column="ingested_at",
    month_column="ingest_month",
    sort_by=(
        "source_table",
        "primary_key",
        "version",
        "kafka_partition",
        "kafka_offset",
    ),
)

PROCESSOR_LOG = MonthlyLog(
    "processor_log",
    {
        "logged_at": TIME,
        "level": TEXT,
        "component": TEXT,
        "event_type": TEXT,
        "source_table": TEXT,
        "message": TEXT,
        **POSITION_COLUMNS,
        "context_json": TEXT,
    },
    time_column="logged_at",
    month_column="log_month",
    sort_by=("logged_at", "component", "event_type"),
)

QUALITY_RESULTS = MonthlyLog(
    "quality_results",
    {
        "checked_at": TIME,
        "check_name": TEXT,
        "check_level": TEXT,
        "severity": TEXT,
        "status": TEXT,
        "failed_count": LONG,
        "details": TEXT,
    },
    time_column="checked_at",
    month_column="check_month",
    sort_by=("checked_at", "check_level", "check_name"),
)

OFFSET_SNAPSHOTS = MonthlyLog(
    "offset_snapshots",
    {
        "captured_at": TIME,
        "consumer_group": TEXT,
        "kafka_topic": TEXT,
        "kafka_partition": INTEGER,
        "current_offset": LONG,
        "high_watermark": LONG,
        "offset_lag": LONG,
    },
    time_column="captured_at",
    month_column="capture_month",
    sort_by=("captured_at", "consumer_group", "kafka_topic", "kafka_partition"),
)

DEAD_LETTERS = MonthlyLog(
    "dead_letters",
    {
        **POSITION_COLUMNS,
        "outcome": TEXT,
        "reason": TEXT,
        "message_key": TEXT,
        "message_value": TEXT,
        "arrived_at": TIME,
        "deliveries": LONG,
        "error_detail": TEXT,
    },
    time_column="arrived_at",
    month_column="arrival_month",
    sort_by=POSITION_KEY,
)

RECOVERED_DEAD_LETTERS = MonthlyLog(
    "recovered_letters",
    {
        **POSITION_COLUMNS,
        "arrived_at": TIME,
        "repairs": TEXT,
        "source_table": TEXT,
        "primary_key": TEXT,
        "version": LONG,
    },
    time_column="arrived_at",
    month_column="arrival_month",
    sort_by=POSITION_KEY,
)

LOGS = (
    RAW_CHANGE_LOG,
    PROCESSOR_LOG,
    QUALITY_RESULTS,
    OFFSET_SNAPSHOTS,
    DEAD_LETTERS,
    RECOVERED_DEAD_LETTERS,
)
