"""Test batch load output, failure recovery and idempotency.

All malformed messages are synthetic.
"""

import json
import shutil
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowtide.ingest import dead_letters, drift, jobs, merge
from rowtide.ingest.envelope import decode
from rowtide.schema import ORDERS, REFUNDS
from rowtide.sinks.logs import RAW_CHANGE_LOG
from rowtide.sinks.scratch import checkpoint_eagerly
from rowtide.sources.messages import read_messages
from rowtide.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    at_minute,
    make_change_message,
    get_parquet_mtimes,
    write_messages,
    get_executed_plan,
    make_message,
    records,
    run_sql,
    make_version_row,
    collect_sorted_rows,
    write_rows,
    write_warehouse,
)

APRIL_OFFSET_MINUTES = 20 * 24 * 60


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_load_overwrites_only_previous_load_of_same_messages(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for run, (offset, key) in enumerate([(0, "monday"), (0, "monday"), (1, "tuesday")]):
        [message_file] = get_parquet_mtimes(
            write_messages(
                tmp_path / str(run), [make_change_message(ORDERS, "c", key, offset)]
            )
        )
        shutil.copy(message_file, input_dir / "change_messages.parquet")
        jobs.raw_change_log(spark, str(input_dir), output)
    assert collect_sorted_rows(RAW_CHANGE_LOG.read(spark, output), "primary_key") == [
        ("monday",),
        ("tuesday",),
    ]


def test_backfill_overwrites_only_target_month_partition(spark, tmp_path, output):
    march = [
        make_change_message(ORDERS, "c", "a", 0),
        make_change_message(ORDERS, "c", "b", 1),
    ]
    april = [
        make_change_message(ORDERS, "c", "c", 2, APRIL_OFFSET_MINUTES),
        make_change_message(ORDERS, "c", "d", 3, APRIL_OFFSET_MINUTES),
    ]
    jobs.raw_change_log(
        spark, write_messages(tmp_path / "partial", march[:1] + april[:1]), output
    )
    april_mtimes = get_parquet_mtimes(f"{output}/raw_change_log/ingest_month=202504")

    complete_dir = write_messages(tmp_path / "complete", march + april)
    for march_rows_before in (1, 2):
        report_df = jobs.backfill_raw_log(spark, complete_dir, output, "202503")
        assert collect_sorted_rows(
            report_df, "ingest_month", "rows_before", "rows_after"
        ) == [
            ("202503", march_rows_before, 2),
            ("202504", 1, 1),
        ]
    jobs.backfill_raw_log(
        spark, write_messages(tmp_path / "without april", march), output, "202504"
    )
    assert (
        get_parquet_mtimes(f"{output}/raw_change_log/ingest_month=202504")
        == april_mtimes
    )
    with pytest.raises(ValueError, match="written like"):
        jobs.backfill_raw_log(spark, complete_dir, output, "202503/..")


def test_in_place_merge_is_idempotent_and_preserves_deletes(spark, tmp_path, output):
    write_warehouse(tmp_path, orders=[make_version_row(ORDERS, "a", 5, is_deleted=1)])
    messages = [
        make_change_message(ORDERS, "u", "a", 0, 4),
        make_change_message(ORDERS, "c", "b", 1, 4),
        make_message("{cut", 2),
    ]
    report_df = jobs.merge_changes_into_warehouse(
        spark, write_messages(tmp_path, messages), output
    )
    assert collect_sorted_rows(report_df, "primary_key", "action") == [
        ("a", "stale"),
        ("b", "inserted"),
    ]

    first_merge_rows = collect_sorted_rows(
        Warehouse.open(spark, output).versions(ORDERS)
    )
    merge.merge(
        read_messages(spark, str(tmp_path)), Warehouse.open(spark, output), output
    )
    assert (
        collect_sorted_rows(Warehouse.open(spark, output).versions(ORDERS))
        == first_merge_rows
    )
    assert collect_sorted_rows(
        dead_letters.read_quarantined(spark, output), "message_value"
    ) == [("{cut",)]


def test_compacted_table_with_later_loads_can_be_recompacted_and_merged(
    spark, tmp_path, output
):
    initial_rows = [
        make_version_row(ORDERS, key, 5)
        for key in ("idle", "old", "gone", "moved", "back")
    ]
    jobs.compact_version_tables(
        spark, write_warehouse(tmp_path / "start", orders=initial_rows), output
    )
    incremental_dir = write_messages(
        tmp_path / "since", [make_change_message(ORDERS, "d", "back", 0, 6)]
    )
    jobs.typed_row_versions(spark, incremental_dir, output)
    dropped_counts_df = jobs.compact_version_tables(spark, output).where(
        "rows_dropped != 0"
    )
    assert collect_sorted_rows(dropped_counts_df, "primary_key", "rows_dropped") == [
        ("back", 1)
    ]

    events = [("u", "old", 4), ("d", "gone", 7), ("u", "moved", 7), ("c", "back", 7)]
    messages = [
        make_change_message(ORDERS, op, key, offset, minute)
        for offset, (op, key, minute) in enumerate(events, 1)
    ]
    messages_df = read_messages(spark, write_messages(tmp_path / "inbox", messages))
    report_df = merge.merge(messages_df, Warehouse.open(spark, output), output)
    assert dict(collect_sorted_rows(report_df, "primary_key", "action")) == dict(
        idle="untouched", old="stale", gone="deleted", moved="updated", back="inserted"
    )
    assert Warehouse.open(spark, output).versions(ORDERS).columns == [
        *ORDERS.stored_columns
    ]


def test_failed_compaction_preserves_previous_tables(spark, hostile_dir, output):
    jobs.compact_version_tables(spark, hostile_dir, output)
    previous_warehouse = Warehouse.open(spark, output)

    def read_with_injected_failure(table):
        failing_condition = F.raise_error("made-up failure").isNull()
        return previous_warehouse.versions(table).where(
            failing_condition if table is REFUNDS else "false"
        )

    with pytest.raises(PySparkException, match="made-up failure"):
        merge.compact(spark, Warehouse(read_with_injected_failure), output)
    assert_tables_equal(
        Warehouse.open(spark, output).versions(ORDERS),
        previous_warehouse.versions(ORDERS),
    )
    retry_report_df = jobs.compact_version_tables(spark, output, output)
    assert set(collect_sorted_rows(retry_report_df, "rows_dropped")) == {(0,)}


def test_compacted_table_is_deduplicated_only_for_keys_in_later_loads(
    spark, hostile_dir, output
):
    jobs.compact_version_tables(spark, hostile_dir, output)
    assert "Exchange" not in get_executed_plan(
        Warehouse.open(spark, output).current(ORDERS)
    )

    jobs.typed_row_versions(spark, hostile_dir, output)
    columns = [*ORDERS.columns, "is_deleted", "version"]
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM merged_rows WHERE source_table = 'orders'"
    )
    current_df = Warehouse.open(spark, output).current(ORDERS, *columns)
    assert_tables_equal(current_df, run_sql(expected_sql, hostile_dir))


def test_snapshot_load_can_be_restored_from_raw_log(spark, tmp_path, output):
    fields = {
        "order_total": Decimal("1.50"),
        "created_at": at_minute(0).replace(microsecond=6),
    }
    snapshot_rows = [make_version_row(ORDERS, key, **fields) for key in "ab"]
    write_rows(tmp_path / "source_orders.parquet", ORDERS.columns, snapshot_rows)
    write_messages(
        tmp_path,
        [
            make_change_message(ORDERS, "d", "a", 0, 0),
            make_change_message(ORDERS, "c", "long gone", 1, -1),
        ],
    )
    loaded_df = jobs.initial_snapshot_load(
        spark, str(tmp_path), output, taken_at=at_minute(0)
    )
    assert collect_sorted_rows(loaded_df, "order_id", "op") == [("a", "d"), ("b", "r")]

    jobs.restore_version_tables(spark, output)
    assert collect_sorted_rows(
        Warehouse.open(spark, output).current(ORDERS)
    ) == collect_sorted_rows(loaded_df, *ORDERS.columns)


def test_restore_raises_when_raw_log_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="no raw log"):
        jobs.restore_version_tables(spark, write_warehouse(tmp_path))


def test_schema_evolution_preserves_new_fields_after_merge(spark, tmp_path, output):
    new_fields = {"channel": "web", "gift.wrap": True, "Version": 2, "x": 1, "y": None}
    batches = [
        [make_change_message(ORDERS, "c", "old", 0)],
        [make_change_message(ORDERS, "c", "new", 1, **new_fields)],
    ]
    for batch_id, messages in enumerate(batches):
        batch_df = read_messages(
            spark, write_messages(tmp_path / str(batch_id), messages)
        )
        decoded_df = drift.with_new_fields(decode(batch_df))
        drift.append_with_schema_evolution(
            checkpoint_eagerly(decoded_df), output, f"load-{batch_id}"
        )

    unrelated_dir = write_messages(
        tmp_path / "later", [make_change_message(REFUNDS, "c", "r", 0)]
    )
    merge.merge(
        read_messages(spark, unrelated_dir), Warehouse.open(spark, output), output
    )

    warehouse = Warehouse.open(spark, output)
    versions_df = warehouse.versions(ORDERS)
    added_columns = dict.fromkeys(
        ["channel", "gift.wrap", "x", "y", "other_fields"], "string"
    )
    assert dict(versions_df.dtypes) == ORDERS.stored_columns | added_columns
    assert collect_sorted_rows(versions_df, "order_id", "channel") == [
        ("new", "web"),
        ("old", None),
    ]
    new_field_values = dict(
        collect_sorted_rows(
            drift.current_new_values(warehouse), "field_name", "field_value"
        )
    )
    assert new_field_values == {
        "channel": "web",
        "gift.wrap": "true",
        "Version": "2",
        "x": "1",
    }


def test_redrive_recovers_only_unambiguous_messages(spark, tmp_path, output):
    uppercase_table_envelope = {
        "op": "c",
        "after": {"order_id": "case"},
        "source": {"table": "ORDERS"},
    }
    null_key_message = make_message(
        {"payload": {"op": "d", "before": {"order_id": None, "note": [1]}}}, 4
    )
    messages = [
        make_change_message(ORDERS, "c", "symbol", 0, order_total="$1,234.50"),
        make_change_message(
            ORDERS, "c", "comma", 1, order_total="5,60", created_at="20/03/2025 00:30"
        ),
        make_change_message(ORDERS, "c", "overtaken", 2, order_total="$1"),
        make_message(uppercase_table_envelope, 3),
        {**null_key_message, "message_key": json.dumps({"order_id": "from key"})},
        make_change_message(
            ORDERS, "c", "either month", 5, created_at="03/04/2025 10:00"
        ),
        make_change_message(ORDERS, "c", "either comma", 6, order_total="1,234"),
        make_change_message(
            ORDERS, "c", "half mended", 7, order_total="$1", created_at="unknown"
        ),
        make_message("{cut", 8),
        make_change_message(ORDERS, "u", "overtaken", 9, 1, order_total="2"),
    ]
    report_df = jobs.dead_letter_redrive(
        spark, write_messages(tmp_path, messages), output
    )
    assert collect_sorted_rows(report_df, "kafka_offset", "status", "repairs") == [
        (0, "applied", "values"),
        (1, "applied", "values"),
        (2, "superseded", "values"),
        (3, "applied", "table_case"),
        (4, "applied", "key"),
        *((offset, "quarantined", None) for offset in range(5, 9)),
    ]
    warehouse = Warehouse.open(spark, output)
    assert collect_sorted_rows(
        warehouse.current(ORDERS, "order_total", "created_at", "is_deleted")
    ) == [
        ("case", None, None, 0),
        ("comma", Decimal("5.60"), at_minute(30), 0),
        ("from key", None, None, 1),
        ("overtaken", 2, None, 0),
        ("symbol", Decimal("1234.50"), None, 0),
    ]
    deletes_df = RAW_CHANGE_LOG.read(spark, output).where("op = 'd'")
    original_delete, repaired_delete = records(deletes_df.orderBy("primary_key"))
    assert json.loads(original_delete["before_json"]) == {"order_id": None, "note": [1]}
    assert json.loads(repaired_delete["before_json"]) == {
        "order_id": "from key",
        "note": [1],
    }

    mtimes_before = get_parquet_mtimes(output)
    jobs.redrive_quarantine(spark, output)
    assert get_parquet_mtimes(output) == mtimes_before
    assert dead_letters.read_quarantined(spark, output).count() == 4
