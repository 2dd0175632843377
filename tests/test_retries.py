"""Test that a retried batch skips completed work and matches the output of an uninterrupted run.

The malformed messages are synthetic and the crashes are simulated.
"""

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.ingest import jobs, load
from rowtide.schema import ORDERS, PAYMENTS
from rowtide.sinks.loads import LoadAttempt
from rowtide.sinks.logs import DEAD_LETTERS, PROCESSOR_LOG, RAW_CHANGE_LOG
from rowtide.sources.messages import read_messages, stream_messages
from rowtide.sources.warehouse import Warehouse
from rowtide.streaming import processor
from tests.support import (
    make_change_message,
    get_parquet_mtimes,
    write_messages,
    make_message,
    collect_sorted_rows,
)

SINKS = {"raw", "versions", "log", "dead_letters"}
MESSAGES = [
    *[make_change_message(ORDERS, "c", "twice", 0, order_total="1.5", coupon="SPRING")]
    * 2,
    make_change_message(ORDERS, "c", None, 1),
    make_change_message(ORDERS, "u", "unfit", 2, order_total="plenty"),
    *[make_message("{cut", 3)] * 2,
    make_message("", 4),
    make_message(None, 5),
    make_message("{nowhere", None),
    make_change_message(PAYMENTS, "d", "gone", 0),
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    return write_messages(tmp_path_factory.mktemp("inbox"), MESSAGES)


@pytest.fixture(scope="module")
def uninterrupted(spark, inbox, tmp_path_factory) -> list:
    warehouse = str(tmp_path_factory.mktemp("uninterrupted"))
    run_processor(spark, inbox, warehouse)
    return read_sink_contents(spark, warehouse)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def run_processor(spark, inbox, warehouse, **options):
    processor.start(
        stream_messages(spark, inbox), warehouse, **options
    ).awaitTermination()


def crash_before_commit(spark, inbox, warehouse):
    written_sinks = set()

    def on_written(sink):
        written_sinks.add(sink)
        if written_sinks == SINKS:
            raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_processor(spark, inbox, warehouse, on_written=on_written)


def crash(*_):
    raise RuntimeError("made-up crash")


def read_sink_contents(spark, warehouse):
    log_dfs = [
        log.read(spark, warehouse)
        for log in (RAW_CHANGE_LOG, PROCESSOR_LOG, DEAD_LETTERS)
    ]
    version_dfs = map(Warehouse.open(spark, warehouse).versions, (ORDERS, PAYMENTS))
    return [collect_sorted_rows(df) for df in (*log_dfs, *version_dfs)]


def test_retry_commits_fully_written_batch_without_rereading_it(
    spark, inbox, warehouse, uninterrupted, monkeypatch
):
    crash_before_commit(spark, inbox, warehouse)
    assert not any(read_sink_contents(spark, warehouse))
    mtimes_before = get_parquet_mtimes(warehouse)
    monkeypatch.setattr(load, "decode", crash)
    run_processor(spark, inbox, warehouse)
    assert get_parquet_mtimes(warehouse) == mtimes_before
    assert read_sink_contents(spark, warehouse) == uninterrupted


def test_retry_after_raw_log_write_prunes_json_columns(
    spark, inbox, warehouse, uninterrupted, monkeypatch
):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_processor(spark, inbox, warehouse, on_written=crash)
    mtimes_before = get_parquet_mtimes(warehouse)
    staging_calls = []
    original_staged = load.staged

    def record_staging_call(df, *options):
        split_size = df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        staging_calls.append(
            (df._jdf.queryExecution().optimizedPlan().toString(), split_size)
        )
        return original_staged(df, *options)

    monkeypatch.setattr(load, "staged", record_staging_call)
    run_processor(spark, inbox, warehouse)
    [(plan, split_size)] = staging_calls
    assert not any(
        name in plan for name in ("before_json", "after_json", "raw_json", "members")
    )
    assert split_size == "16m"
    assert (
        mtimes_before and mtimes_before.items() < get_parquet_mtimes(warehouse).items()
    )
    assert read_sink_contents(spark, warehouse) == uninterrupted


def test_other_sinks_do_not_depend_on_raw_log_columns(
    spark, inbox, warehouse, uninterrupted
):
    load.load_messages(read_messages(spark, inbox), warehouse, "first", written=["raw"])
    assert read_sink_contents(spark, warehouse) == [[], *uninterrupted[1:]]
    load.load_messages(
        read_messages(spark, inbox), warehouse, "first", widen=True, written=["raw"]
    )
    assert (
        collect_sorted_rows(Warehouse.open(spark, warehouse).versions(ORDERS), "coupon")
        == [("SPRING",)] * 2
    )


def test_retry_overwrites_sink_not_marked_as_written(
    spark, inbox, warehouse, uninterrupted, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(LoadAttempt, "mark_written", crash)
        run_processor(spark, inbox, warehouse)
    mtimes_before = get_parquet_mtimes(warehouse)
    run_processor(spark, inbox, warehouse)
    assert (
        mtimes_before
        and not mtimes_before.keys() & get_parquet_mtimes(warehouse).keys()
    )
    assert read_sink_contents(spark, warehouse) == uninterrupted


def test_retry_with_schema_evolution_rewrites_version_tables(spark, inbox, warehouse):
    crash_before_commit(spark, inbox, warehouse)
    run_processor(spark, inbox, warehouse, widen=True)
    assert (
        collect_sorted_rows(Warehouse.open(spark, warehouse).versions(ORDERS), "coupon")
        == [("SPRING",)] * 2
    )


def test_dead_letter_written_between_attempts_is_not_duplicated(
    spark, inbox, warehouse, tmp_path
):
    crash_before_commit(spark, inbox, warehouse)
    jobs.dead_letter_messages(
        spark, write_messages(tmp_path, [make_message("{cut", 3)]), warehouse
    )
    run_processor(spark, inbox, warehouse)
    offsets = collect_sorted_rows(DEAD_LETTERS.read(spark, warehouse), "kafka_offset")
    assert offsets == [(1,), (2,), (3,), (4,), (None,)]


def test_empty_batch_can_be_retried(spark, warehouse, tmp_path):
    inbox = write_messages(tmp_path, [])
    crash_before_commit(spark, inbox, warehouse)
    run_processor(spark, inbox, warehouse)
    assert not any(read_sink_contents(spark, warehouse))
