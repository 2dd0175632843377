"""Test maintenance during ingestion and after crashes: no data loss, duplicates or dirty reads.

The malformed messages and corrupt files are synthetic test data.
"""

import json
import threading

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.ingest import jobs, load, merge
from rowtide.ingest.envelope import decode
from rowtide.ingest.records import build_processor_log_rows
from rowtide.monitoring.jobs import health_page_refresh, health_report
from rowtide.schema import ORDERS, PAYMENTS, SELLERS
from rowtide.sinks import folders
from rowtide.sinks.generations import read_published
from rowtide.sinks.logs import PROCESSOR_LOG, RAW_CHANGE_LOG
from rowtide.sources.messages import read_messages, stream_messages
from rowtide.sources.warehouse import Warehouse
from rowtide.streaming import processor
from rowtide.streaming.jobs import ingest_change_stream, rebuild_warehouse
from tests.support import (
    at_minute,
    make_change_message,
    write_messages,
    make_message,
    make_version_row,
    collect_sorted_rows,
    write_rows,
    write_warehouse,
)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def inbox(tmp_path):
    """Return a function that writes messages to a new directory on each call."""
    dir_ids = iter(range(100))
    return lambda *messages: write_messages(
        tmp_path / f"inbox{next(dir_ids)}", messages
    )


def make_crash_callback(target_sink):
    def on_written(sink):
        if sink == target_sink:
            raise RuntimeError("made-up crash")

    return on_written


def read_order_ids(spark, warehouse):
    return [
        key
        for (key,) in collect_sorted_rows(
            Warehouse.open(spark, warehouse).versions(ORDERS), "order_id"
        )
    ]


def read_change_log_keys(spark, warehouse):
    return [
        key
        for (key,) in collect_sorted_rows(
            RAW_CHANGE_LOG.read(spark, warehouse), "primary_key"
        )
    ]


def test_partial_load_is_invisible_and_its_retry_survives_compaction(
    spark, inbox, warehouse
):
    jobs.typed_row_versions(
        spark, inbox(make_change_message(ORDERS, "c", "a", 0)), warehouse
    )
    batch_df = read_messages(
        spark,
        inbox(
            make_change_message(ORDERS, "c", "b", 1),
            make_change_message(PAYMENTS, "c", "p", 0),
        ),
    )
    with pytest.raises(RuntimeError, match="made-up crash"):
        load.load_messages(
            batch_df, warehouse, "second", on_written=make_crash_callback("versions")
        )
    assert (
        read_order_ids(spark, warehouse) == ["a"]
        and read_change_log_keys(spark, warehouse) == []
    )

    snapshot = Warehouse.open(spark, warehouse)
    load.load_messages(batch_df, warehouse, "second")
    assert snapshot.versions(PAYMENTS).isEmpty()
    merge.compact(spark, snapshot, warehouse)
    assert read_order_ids(spark, warehouse) == ["a", "b"]


def test_restore_preserves_added_columns_and_rejects_incomplete_log(
    spark, inbox, warehouse
):
    extra_fields = {f"field_{i}": str(i) for i in range(205)} | {"n" * 300: "long"}
    messages_df = read_messages(
        spark, inbox(make_change_message(ORDERS, "c", "wide", 0, **extra_fields))
    )
    load.load_messages(messages_df, warehouse, "first", widen=True)
    jobs.restore_version_tables(spark, warehouse)
    restored_df = Warehouse.open(spark, warehouse).versions(ORDERS)
    assert collect_sorted_rows(restored_df, *extra_fields) == [
        tuple(extra_fields.values())
    ]

    jobs.typed_row_versions(
        spark, inbox(make_change_message(ORDERS, "c", "unlogged", 1)), warehouse
    )
    with pytest.raises(ValueError, match="lacks 1 stored rows"):
        jobs.restore_version_tables(spark, warehouse)
    assert read_order_ids(spark, warehouse) == ["unlogged", "wide"]


def test_large_integers_keep_precision_in_raw_log_and_restore(spark, inbox, warehouse):
    large_id = int("1" * 40)
    extra_fields = {
        "nested": [-large_id, {"huge": 10**400}, 1.5],
        "quoted": f'\\" {large_id}',
        "fits": 10**37,
    }
    envelopes = [
        {"op": "c", "after": {"order_id": large_id, **extra_fields}},
        {"op": "d", "before": {"order_id": large_id + 1}},
    ]
    input_dir = inbox(
        make_message(envelopes[0], 0), make_message({"payload": envelopes[1]}, 1)
    )
    load.load_messages(read_messages(spark, input_dir), warehouse, "first")
    columns = "kafka_offset", "raw_json", "before_json", "after_json"
    log_rows = collect_sorted_rows(RAW_CHANGE_LOG.read(spark, warehouse), *columns)
    assert [[json.loads(text or "null") for text in row[1:]] for row in log_rows] == [
        [envelope, envelope.get("before"), envelope.get("after")]
        for envelope in envelopes
    ]
    jobs.restore_version_tables(spark, warehouse)
    assert read_order_ids(spark, warehouse) == [str(large_id), str(large_id + 1)]


def test_rebuild_from_another_session_terminates_processor(spark, tmp_path, warehouse):
    input_dir = write_messages(tmp_path, [make_change_message(ORDERS, "c", "a", 0)])
    query = processor.start(
        stream_messages(spark, input_dir), warehouse, interval="1 second"
    )
    query.processAllAvailable()
    rebuild_warehouse(spark.newSession(), input_dir, warehouse)
    write_messages(tmp_path, [make_change_message(ORDERS, "c", "b", 1)])
    with pytest.raises(StreamingQueryException, match="being rebuilt"):
        query.awaitTermination(120)
    ingest_change_stream(spark, input_dir, warehouse)
    assert read_change_log_keys(spark, warehouse) == ["a", "b"]


def test_interrupted_backfill_preserves_month_partition(
    spark, inbox, warehouse, monkeypatch
):
    jobs.raw_change_log(
        spark, inbox(make_change_message(ORDERS, "c", "old", 0)), warehouse
    )
    monkeypatch.setattr(
        folders, "write_json", lambda *_: make_crash_callback("rows")("rows")
    )
    with pytest.raises(RuntimeError, match="made-up crash"):
        jobs.backfill_raw_log(
            spark,
            inbox(make_change_message(ORDERS, "c", "new", 1)),
            warehouse,
            "202503",
        )
    assert read_change_log_keys(spark, warehouse) == ["old"]


def test_log_consolidation_preserves_concurrent_load(spark, inbox, warehouse):
    def append_change(key):
        jobs.raw_change_log(
            spark, inbox(make_change_message(ORDERS, "c", key, ord(key))), warehouse
        )

    for key in "cab":
        append_change(key)
    report = RAW_CHANGE_LOG.consolidate(
        spark, warehouse, on_written=lambda: append_change("d")
    )
    assert report == [("202503", 3, 1)]
    for files_before in (2, 1):
        assert read_change_log_keys(spark, warehouse) == list("abcd")
        report = jobs.consolidate_logs(spark, warehouse)
        assert collect_sorted_rows(report) == [
            ("raw_change_log", "202503", files_before, 1)
        ]


def test_dead_letter_is_not_duplicated_after_crash_and_redelivery(
    spark, tmp_path, warehouse
):
    input_dir = write_messages(
        tmp_path, [make_message("{cut", 0), make_message(None, 1)]
    )
    stream_df = stream_messages(spark, input_dir)
    crash_callback = make_crash_callback("dead_letters")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        processor.start(
            stream_df, warehouse, on_written=crash_callback
        ).awaitTermination()
    ingest_change_stream(
        spark, write_messages(tmp_path, [make_message("{cut", 0)]), warehouse
    )
    dead_letters_df = jobs.dead_letter_queue(spark, warehouse)
    assert collect_sorted_rows(
        dead_letters_df, "message_value", "error_rows", "raw_rows"
    ) == [("{cut", 2, 0)]


def test_redriven_messages_are_marked_in_raw_log_and_survive_restore(
    spark, inbox, warehouse
):
    input_dir = inbox(
        make_change_message(ORDERS, "c", "plain", 0, order_total="1"),
        make_change_message(ORDERS, "c", "euros", 1, order_total="€2", currency="EUR"),
        make_change_message(
            ORDERS, "c", "at odds", 2, order_total="€3", currency="USD"
        ),
        make_change_message(
            ORDERS, "c", "spaced", 3, created_at="2025-03-20 00:00:00Z"
        ),
    )
    jobs.dead_letter_redrive(spark, input_dir, warehouse)
    log_rows = collect_sorted_rows(
        RAW_CHANGE_LOG.read(spark, warehouse), "primary_key", "raw_json"
    )
    repair_markers = {
        (key, json.loads(envelope).get("repairs")) for key, envelope in log_rows
    }
    original_entries = {(key, None) for key in ("plain", "euros", "at odds", "spaced")}
    assert repair_markers == original_entries | {
        ("euros", "values"),
        ("spaced", "values"),
    }
    jobs.restore_version_tables(spark, warehouse)
    assert read_order_ids(spark, warehouse) == ["euros", "plain", "spaced"]


def test_resync_corrects_stale_rows_idempotently_and_preserves_newer_rows(
    spark, tmp_path
):
    warehouse_rows = [
        make_version_row(ORDERS, "agrees"),
        make_version_row(ORDERS, "spoilt", order_status="?"),
        make_version_row(ORDERS, "buried", is_deleted=1),
        make_version_row(ORDERS, "lingers"),
        make_version_row(ORDERS, "gone", is_deleted=1),
        make_version_row(ORDERS, "newer", 10, order_status="PAID"),
    ]
    source_rows = [
        make_version_row(ORDERS, key)
        for key in ("agrees", "spoilt", "buried", "lost", "newer")
    ]
    write_rows(tmp_path / "source_orders.parquet", ORDERS.columns, source_rows)
    data_dir = write_warehouse(tmp_path, orders=warehouse_rows)
    actions = dict(
        collect_sorted_rows(
            jobs.resync_table(spark, data_dir, data_dir, at_minute(10)),
            "order_id",
            "action",
        )
    )
    assert actions == dict(
        spoilt="update", buried="revive", lost="insert", lingers="delete"
    )
    assert jobs.resync_table(spark, data_dir, data_dir, at_minute(10)).isEmpty()
    log_rows = collect_sorted_rows(
        RAW_CHANGE_LOG.read(spark, data_dir), "op", "snapshot"
    )
    assert log_rows == [("d", "resync"), *[("r", "resync")] * 3]


def test_any_table_can_be_bootstrapped(spark, tmp_path, warehouse):
    write_rows(
        tmp_path / "source_sellers.parquet",
        SELLERS.columns,
        [make_version_row(SELLERS, "old")],
    )
    data_dir = write_messages(
        tmp_path, [make_change_message(SELLERS, "c", "new", 0, 1)]
    )
    loaded_df = jobs.initial_snapshot_load(
        spark, data_dir, warehouse, at_minute(0), table="sellers"
    )
    assert collect_sorted_rows(loaded_df, "seller_id", "op") == [
        ("new", "c"),
        ("old", "r"),
    ]


def test_health_report_counts_current_run_and_corrupt_log_affects_only_dependent_outputs(
    spark, tmp_path, warehouse
):
    write_warehouse(tmp_path, orders=[make_version_row(ORDERS, "o", order_total=-1)])
    data_dir = write_messages(
        tmp_path, [make_change_message(ORDERS, "c", "a", 0), make_message("{cut", 1)]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            health_report(spark, data_dir, warehouse), "quality_failures"
        ) == [(1,)]

    [partition_dir] = (tmp_path / "warehouse" / PROCESSOR_LOG.name).glob("*=*/*=*")
    (partition_dir / "corrupt.parquet").write_text("made up for the test")
    metrics_df = health_page_refresh(spark, warehouse, warehouse)
    assert collect_sorted_rows(metrics_df) == [
        (1, 0, 2, "2025-03-20 00:00:00.000", 1, 10, 0, 2)
    ]
    unavailable_df = read_published(spark, f"{warehouse}/health_page", "unavailable")
    assert collect_sorted_rows(unavailable_df) == [
        ("failed_events",),
        ("recent_processor_log",),
    ]


def test_spoofed_end_marker_is_rejected_and_large_numeric_ids_stay_distinct(
    spark, inbox
):
    order_ids = [int("1" * 39 + digit) for digit in "12"]
    input_dir = inbox(
        make_message(
            '{"op":"c","after":{"order_id":"o"}},"end of document"] junk {{', 0
        ),
        make_change_message(ORDERS, "c", order_ids[0], 1),
        make_message({"payload": {"op": "d", "before": {"order_id": order_ids[1]}}}, 2),
    )
    keys = collect_sorted_rows(
        jobs.latest_state_from_log(spark, input_dir), "primary_key"
    )
    assert keys == [(str(order_id),) for order_id in order_ids]


def test_log_consolidation_splits_month_partition_by_row_count(spark, inbox, warehouse):
    messages = [
        make_change_message(ORDERS, "c", "o", n, n + n % 2 * 40 * 24 * 60)
        for n in range(20)
    ]
    log_df = build_processor_log_rows(decode(read_messages(spark, inbox(*messages))))
    for load_id in "abc":
        PROCESSOR_LOG.append(log_df, warehouse, load_id)
    rows_before = collect_sorted_rows(PROCESSOR_LOG.read(spark, warehouse))
    for file_counts in ((3, 2), (2, 2)):
        report = PROCESSOR_LOG.consolidate(spark, warehouse, file_rows=15)
        assert [month_stats[1:] for month_stats in report] == [file_counts, file_counts]
    assert collect_sorted_rows(PROCESSOR_LOG.read(spark, warehouse)) == rows_before


def test_failed_load_skips_version_table_writes(spark, inbox, warehouse, monkeypatch):
    messages_df = read_messages(
        spark, inbox(make_change_message(ORDERS, "c", "o", 0), make_message("{cut", 1))
    )
    crash_event = threading.Event()
    written_sinks = []
    original_raw_log_rows = load.raw_log_rows

    def build_raw_log_rows_after_crash(decoded_df):
        assert crash_event.wait(60)
        return original_raw_log_rows(decoded_df)

    def crash_on_dead_letters(sink):
        written_sinks.append(sink)
        if sink == "dead_letters":
            crash_event.set()
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(load, "raw_log_rows", build_raw_log_rows_after_crash)
    with pytest.raises(RuntimeError, match="made-up crash"):
        load.load_messages(
            messages_df, warehouse, "first", on_written=crash_on_dead_letters
        )
    assert sorted(written_sinks) == ["dead_letters", "log", "raw"]
    load.load_messages(messages_df, warehouse, "first")
    assert read_order_ids(spark, warehouse) == ["o"]
