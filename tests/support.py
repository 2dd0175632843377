"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowtide import definitions
from rowtide.schema import (
    INTEGER,
    LONG,
    MONEY,
    TABLES,
    TEXT,
    TIME,
    VERSION_COLUMNS,
    SourceTable,
)
from rowtide.sources.messages import MESSAGE_COLUMNS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
START = datetime(2025, 3, 20, tzinfo=timezone.utc)

# Prevent small inputs from being broadcast or coalesced, and use a non-UTC session time zone.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

_ARROW_TYPES = {
    TEXT: pa.string(),
    INTEGER: pa.int32(),
    LONG: pa.int64(),
    MONEY: pa.decimal128(12, 2),
    TIME: pa.timestamp("us", "UTC"),
}
_DEFAULT_VALUES = {TEXT: "", INTEGER: 1, MONEY: Decimal(0), TIME: None}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def to_epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_version_row(
    table: SourceTable, key: str, minute: float = 0, **overrides
) -> dict:
    """Build a version table row committed and ingested at `minute`."""
    return {
        **{
            name: _DEFAULT_VALUES[data_type]
            for name, data_type in table.columns.items()
        },
        table.key: key,
        "is_deleted": 0,
        "version": to_epoch_ms(at_minute(minute)) * 100_000,
        "ingested_at": at_minute(minute),
        **overrides,
    }


def make_message(
    value: object, offset: int, topic: str = "orders", minute: float = 0
) -> dict:
    """Build a Kafka message, serializing `value` as JSON unless it is a string or None."""
    return {
        "kafka_topic": f"shop.public.{topic}",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "message_key": None,
        "message_value": (
            value if value is None or isinstance(value, str) else json.dumps(value)
        ),
        "arrived_at": at_minute(minute),
    }


def make_change_message(
    table: SourceTable, op: str, key: str, offset: int, minute: float = 0, **fields
) -> dict:
    """Build a Kafka message for a well-formed CDC event committed at `minute`."""
    envelope = {
        "op": op,
        "before" if op == "d" else "after": {table.key: key, **fields},
        "source": {"table": table.name, "ts_ms": to_epoch_ms(at_minute(minute))},
    }
    return make_message(envelope, offset, table.name, minute)


def write_rows(path: Path, columns: Mapping[str, str], rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet file in the directory `path`."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_messages(data_dir: Path, messages: Iterable[dict]) -> str:
    write_rows(data_dir / "change_messages.parquet", MESSAGE_COLUMNS, messages)
    return str(data_dir)


def write_warehouse(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all ten version tables, leaving those absent from `rows_by_table` empty."""
    for table in TABLES:
        columns = {**table.columns, **VERSION_COLUMNS}
        write_rows(
            data_dir / f"cur_{table.name}.parquet",
            columns,
            rows_by_table.get(table.name, []),
        )
    return str(data_dir)


def read_rows(path: str | Path) -> list[dict]:
    return pq.read_table(path, partitioning=None).to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only `columns` if given."""
    return sorted(
        _count_row_occurrences(df.select(*columns or "*").toArrow()).elements(),
        key=repr,
    )


def get_parquet_mtimes(data_dir: str | Path) -> dict[Path, int]:
    """Map each Parquet file under `data_dir` to its modification time in nanoseconds."""
    files = [path for path in Path(data_dir).rglob("*.parquet") if path.is_file()]
    return {path: path.stat().st_mtime_ns for path in files}


def register_tables(
    connection: duckdb.DuckDBPyConnection, data_dir: str | Path
) -> None:
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query over `data_dir`. The query may reference the SQL definitions."""
    with duckdb.connect() as connection:
        register_tables(connection, data_dir)
        return connection.sql(definitions.build_standalone_sql(sql)).to_arrow_table()


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    extra_rows = _count_row_occurrences(actual_table) - _count_row_occurrences(
        expected_table
    )
    missing_rows = _count_row_occurrences(expected_table) - _count_row_occurrences(
        actual_table
    )
    assert (
        not extra_rows and not missing_rows
    ), f"surplus {list(extra_rows)[:3]}, lacking {list(missing_rows)[:3]}"


def assert_matches_sql_definition(
    actual: DataFrame, name: str, data_dir: str | Path
) -> None:
    assert_tables_equal(actual, run_sql(definitions.text(name), data_dir))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count rows read by Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _count_row_occurrences(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))
