"""Tests for the stream processor: file layout, restarts, crash recovery and rebuilds."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowtide.ingest.jobs import compact_version_tables, restore_version_tables
from rowtide.ingest.load import load_messages, summarize_sinks
from rowtide.plans.jobs import fact_orders
from rowtide.schema import ORDERS, TABLES
from rowtide.sinks.logs import PROCESSOR_LOG, QUALITY_RESULTS, RAW_CHANGE_LOG
from rowtide.sources.messages import read_messages, stream_messages
from rowtide.sources.warehouse import Warehouse
from rowtide.streaming import processor
from rowtide.streaming.jobs import ingest_change_stream, rebuild_warehouse
from tests.support import (
    assert_matches_sql_definition,
    assert_tables_equal,
    make_change_message,
    get_parquet_mtimes,
    write_messages,
    read_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def ingested(spark, sample_dir, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    summary_df = ingest_change_stream(spark, sample_dir, str(warehouse_dir))
    assert_matches_sql_definition(summary_df, "ingest_change_stream", sample_dir)
    return warehouse_dir


@pytest.mark.parametrize(
    "log", [RAW_CHANGE_LOG, PROCESSOR_LOG], ids=lambda log: log.name
)
def test_logs_are_partitioned_by_month_and_sorted_within_files(ingested, log):
    partitions = sorted(path.name for path in (ingested / log.name).glob("*=*"))
    assert partitions == [f"{log.month_column}=202503", f"{log.month_column}=202504"]
    for path in get_parquet_mtimes(ingested / log.name):
        sort_keys = [
            tuple(row[name] for name in log.sort_by) for row in read_rows(path)
        ]
        assert sort_keys == sorted(sort_keys)


def test_version_table_files_have_expected_columns_and_are_sorted_by_key(ingested):
    for table in TABLES:
        for path in get_parquet_mtimes(ingested / f"cur_{table.name}.parquet"):
            rows = read_rows(path)
            assert list(rows[0]) == list(table.stored_columns)
            assert [row[table.key] for row in rows] == sorted(
                row[table.key] for row in rows
            )


def test_version_tables_can_be_restored_from_the_raw_log(spark, ingested):
    def read_version_tables():
        return Warehouse.open(spark, str(ingested)).stacked(
            TABLES, lambda t: t.stored_columns
        )

    original_df = read_version_tables()
    restore_version_tables(spark, str(ingested))
    assert not set(read_version_tables().inputFiles()) & set(original_df.inputFiles())
    assert_tables_equal(read_version_tables(), original_df)


def test_crashes_between_sink_writes_cause_no_data_loss_or_duplicates(
    spark, hostile_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    warehouse_dir = str(tmp_path / "warehouse")
    messages = read_rows(f"{hostile_dir}/change_messages.parquet")

    def run(crash_after=None):
        def on_written(sink):
            if sink == crash_after:
                raise RuntimeError("made-up crash")

        stream_df = stream_messages(spark, str(input_dir))
        processor.start(
            stream_df, warehouse_dir, on_written=on_written
        ).awaitTermination()

    write_messages(input_dir, messages[:500])
    run()
    write_messages(input_dir, messages[500:])
    for sink in ("raw", "log"):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run(crash_after=sink)
    run()
    assert_matches_sql_definition(
        summarize_sinks(spark, warehouse_dir), "ingest_change_stream", hostile_dir
    )

    mtimes_before = get_parquet_mtimes(warehouse_dir)
    run()
    assert get_parquet_mtimes(warehouse_dir) == mtimes_before


def test_rejects_checkpoint_that_does_not_match_warehouse(spark, sample_dir, ingested):
    with pytest.raises(ValueError, match="other progress"):
        ingest_change_stream(
            spark, sample_dir, str(ingested), str(ingested / "elsewhere")
        )


def test_rebuild_discards_old_data_and_processor_resumes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse_dir = str(tmp_path / "warehouse")
    stale_dir = write_messages(
        tmp_path / "stale", [make_change_message(ORDERS, "c", "stale", 0)]
    )
    query = processor.start(
        stream_messages(spark, stale_dir), warehouse_dir, interval="1 second"
    )
    query.processAllAvailable()

    write_messages(
        input_dir, [make_change_message(ORDERS, "c", "a", 0, order_total="-1")]
    )
    summary_df = rebuild_warehouse(spark, str(input_dir), warehouse_dir)
    assert not query.isActive
    assert collect_sorted_rows(summary_df.where("raw_rows > 0")) == [
        ("orders", 1, 1, 1, 1, 1)
    ]
    assert summary_df.count() == 10
    assert QUALITY_RESULTS.read(spark, warehouse_dir).count() == 5

    compact_version_tables(spark, warehouse_dir, warehouse_dir)
    ingest_change_stream(
        spark,
        write_messages(input_dir, [make_change_message(ORDERS, "c", "b", 1)]),
        warehouse_dir,
    )
    assert collect_sorted_rows(fact_orders(spark, warehouse_dir), "order_id") == [
        ("a",),
        ("b",),
    ]
    assert RAW_CHANGE_LOG.read(spark, warehouse_dir).count() == 2


def test_json_envelope_columns_are_not_dictionary_encoded(spark, tmp_path):
    messages_df = read_messages(
        spark, write_messages(tmp_path, [make_change_message(ORDERS, "c", "o", 0)] * 50)
    )
    load_messages(messages_df, str(tmp_path / "warehouse"), "first")
    (path,) = get_parquet_mtimes(tmp_path / "warehouse" / RAW_CHANGE_LOG.name)
    column_chunks = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    dict_columns = {
        chunk["path_in_schema"]
        for chunk in column_chunks
        if chunk["has_dictionary_page"]
    }
    assert "source_table" in dict_columns and not dict_columns & {
        "before_json",
        "after_json",
        "raw_json",
    }
