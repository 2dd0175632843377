"""Test the physical plan properties that determine performance at scale."""

import random
import re

import pyarrow.parquet as pq
import pytest

from rowtide.cli import JOBS
from rowtide.ingest import merge
from rowtide.ingest.load import decoded_once
from rowtide.ingest.records import RAW_INPUTS, VERSION_INPUTS, version_rows
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import newest
from rowtide.schema import ORDERS, TABLES
from rowtide.sinks.upserts import PAGE_ROWS, UpsertTable
from rowtide.sources.messages import read_messages
from rowtide.sources.warehouse import Warehouse
from tests.support import (
    make_change_message,
    configured,
    write_messages,
    get_executed_plan,
    count_scanned_rows,
)


@pytest.mark.parametrize(
    "name",
    [
        "classify_messages",
        "latest_state_from_log",
        "changed_columns_audit",
        "topic_freshness",
    ],
)
def test_messages_are_parsed_once_in_the_jvm(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_overview_scans_each_table_once_and_prunes_columns(cluster_like, sample_dir):
    plan = get_executed_plan(JOBS["mart_executive_overview"](cluster_like, sample_dir))
    assert plan.count("FileScan") == 4
    assert not re.search("created_at|seller_name|Broadcast|Cartesian", plan)


@pytest.mark.parametrize("name", ["orphan_references", "delete_cascade_closure"])
def test_foreign_key_jobs_scan_each_table_once(cluster_like, sample_dir, name):
    assert (
        get_executed_plan(JOBS[name](cluster_like, sample_dir)).count("FileScan") == 10
    )


def test_versions_are_partially_aggregated_before_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["fact_orders"](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_top_n_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(JOBS["recent_orders"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_lookup_join_allows_aqe_skew_optimization(cluster_like):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = cluster_like.range(50_000).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id)"
    )
    lookup_df = newest(
        cluster_like.range(100).selectExpr("id % 50 AS key", "id"), ["key"], ["id"]
    )
    with configured(cluster_like, skew_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, lookup_df, "key")
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(lookup_df, "key", "left")
        )


def test_small_key_lookup_does_not_shuffle_stored_state(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), {"id": "bigint", "value": "bigint"}, ["id"]
    )
    table.write(0, spark.range(100_000).selectExpr("id", "xxhash64(id) AS value"))
    table.write(1, spark.range(5).selectExpr("id", "0 AS value"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        result_df = table.after(1, spark.range(10))
        assert (
            "SortMergeJoin"
            not in result_df._jdf.queryExecution().executedPlan().toString()
        )
        assert result_df.count() == 10


@pytest.mark.parametrize("size", [50_000, 500_000])
def test_small_key_lookup_scans_bounded_pages_regardless_of_state_size(
    spark, tmp_path, size
):
    def make_df(row_count, value_expr):
        return spark.range(row_count).selectExpr(
            "md5(string(id)) AS key", f"{value_expr} AS value"
        )

    table = UpsertTable(
        spark, str(tmp_path), {"key": "string", "value": "bigint"}, ["key"]
    )
    table.write(0, make_df(size, "id"))
    table.write(1, make_df(2, "-1"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.after(1, make_df(3, "id").select("key"))
        assert count_scanned_rows(result_df) <= 4 * 3 * PAGE_ROWS
    assert sorted(row.value for row in result_df.collect()) == [-1, -1, 2]
    for key_count in (0, 256, 257):
        assert (
            table.after(1, make_df(key_count, "id").select("key")).count() == key_count
        )


def test_secondary_column_lookup_scans_only_matching_row_groups(spark, tmp_path):
    def make_df(row_count, parent_expr):
        ids_df = spark.range(row_count, numPartitions=min(row_count, 16))
        return ids_df.selectExpr("id", f"md5(string({parent_expr})) AS parent")

    schema = {"id": "bigint", "parent": "string"}
    table = UpsertTable(spark, str(tmp_path), schema, ["id"], searched=["parent"])
    table.write(0, make_df(160_000, "id div 3"))
    table.write(1, make_df(1, "1"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        for parent, child_ids in [("0", [1, 2]), ("1", [0, 3, 4, 5])]:
            result_df = table.after(1, make_df(1, parent).select("parent"))
            assert count_scanned_rows(result_df) < 32_000
            assert sorted(row.id for row in result_df.collect()) == child_ids


def test_version_rows_scan_only_staged_files_of_their_table(spark, sample_dir):
    with (
        decoded_once(read_messages(spark, sample_dir), *VERSION_INPUTS) as decoded_df,
        configured(spark, {"spark.sql.adaptive.enabled": "false"}),
    ):
        orders_df = version_rows(decoded_df, ORDERS)
        assert not re.search(
            "InMemoryTableScan|parseJson|Exchange", get_executed_plan(orders_df)
        )
        assert (
            count_scanned_rows(version_rows(decoded_df, ORDERS))
            == orders_df.count()
            > 0
        )


def test_compaction_and_upsert_scan_and_shuffle_table_once(cluster_like, sample_dir):
    warehouse = Warehouse.open(cluster_like, sample_dir)
    compaction_plan = get_executed_plan(merge.compacted_rows(warehouse, ORDERS))
    assert (compaction_plan.count("FileScan"), compaction_plan.count("Exchange")) == (
        1,
        1,
    )
    with decoded_once(
        read_messages(cluster_like, sample_dir), *VERSION_INPUTS
    ) as decoded_df:
        upsert_plan = get_executed_plan(
            merge.upsert_rows(warehouse, ORDERS, version_rows(decoded_df, ORDERS))
        )
    assert (upsert_plan.count("FileScan"), upsert_plan.count("Exchange")) == (2, 1)


@pytest.mark.parametrize(
    "name", ["compact_version_tables", "merge_changes_into_warehouse"]
)
def test_rewrite_report_reads_only_new_files(cluster_like, sample_dir, name):
    report_df = JOBS[name](cluster_like, sample_dir)
    assert not re.search("Exchange|Join", get_executed_plan(report_df))
    assert all("/compactions/" in path for path in report_df.inputFiles())


def test_stock_movement_audit_shuffles_only_referenced_products(
    cluster_like, sample_dir
):
    plan = get_executed_plan(JOBS["stock_movement_audit"](cluster_like, sample_dir))
    assert (
        plan.index("partial_max")
        < plan.index("LeftSemi, BuildRight")
        < plan.index("FileScan")
    )


@pytest.mark.parametrize(
    "name", ["late_version_arrivals", "payment_status_transitions"]
)
def test_history_jobs_shuffle_once_without_hot_keys(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan


def test_partitioned_writes_skip_sort_while_decoded_messages_are_staged(
    spark, tmp_path
):
    messages_df = read_messages(
        spark, write_messages(tmp_path, [make_change_message(ORDERS, "c", "o", 0)])
    )
    spark.sql(
        "CREATE TABLE by_folder (id long, folder long) USING parquet PARTITIONED BY (folder)"
    )
    explain_sql = "EXPLAIN INSERT INTO by_folder SELECT id, id % 3 FROM range(9)"
    with decoded_once(messages_df, *VERSION_INPUTS):
        assert "Sort" not in spark.sql(explain_sql).first()[0]
    assert "Sort" in spark.sql(explain_sql).first()[0]


def test_sinks_read_decoded_messages_in_small_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Make each small file count as 40 MB when Spark plans input splits.
    session.conf.set("spark.sql.files.openCostInBytes", "40m")
    input_dir = write_messages(
        tmp_path, [make_change_message(table, "c", "id", 0) for table in TABLES]
    )
    with decoded_once(read_messages(session, input_dir), *VERSION_INPUTS) as decoded_df:
        assert decoded_df.rdd.getNumPartitions() == len(TABLES) // 2
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_decoded_messages_are_flushed_in_small_row_groups(spark, tmp_path):
    rng = random.Random(0)
    order_messages = [
        make_change_message(ORDERS, "c", "o", n, note=rng.randbytes(1000).hex())
        for n in range(50)
    ]
    messages_df = read_messages(spark, write_messages(tmp_path, order_messages * 100))
    with decoded_once(messages_df, *RAW_INPUTS, *VERSION_INPUTS) as decoded_df:
        (metadata,) = map(pq.read_metadata, decoded_df.inputFiles())
    row_group_sizes = [
        metadata.row_group(n).total_byte_size for n in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 5000 and max(row_group_sizes) < 2**24 < sum(
        row_group_sizes
    )
