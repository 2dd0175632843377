"""Test the generic operators against brute-force results, including on heavily skewed keys."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rowtide.functions import times
from rowtide.operators.components import find_connected_components
from rowtide.operators.frames import empty, estimate_input_bytes, create_literal_df
from rowtide.operators.joins import lookup_join
from rowtide.operators.ordered import OrderedRows, running_max, running_min, running_sum
from rowtide.operators.ranking import with_row_number
from rowtide.sinks.upserts import UpsertTable
from tests.support import records, collect_sorted_rows


def test_running_aggregates_carry_across_partitions(cluster_like):
    rng = random.Random(0)
    keys = ["hot"] * 12 + [None] * 5 + list("abcxyz")
    rows = [
        (rng.choice(keys), n, rng.choice([None, *range(-5, 6)])) for n in range(400)
    ]
    df = create_literal_df(
        cluster_like, rows, {"key": "string", "n": "int", "value": "int"}
    )
    aggregated = (
        OrderedRows.of(df, ["key"], ["n"])
        .over_earlier(total=running_sum("value"), previous=running_max("n"))
        .where("n NOT BETWEEN 20 AND 380")
        .over_later(least_total=running_min("total"))
    )

    def sum_preceding(key, n):
        preceding_values = [
            v for k, m, v in rows if k == key and m < n and v is not None
        ]
        return sum(preceding_values) if preceding_values else None

    filtered_rows = [(key, n) for key, n, _ in rows if not 20 <= n <= 380]
    actual_rows = records(aggregated.rows)
    assert sorted(row["n"] for row in actual_rows) == [n for _, n in filtered_rows]
    for row in actual_rows:
        key, n = row["key"], row["n"]
        following_totals = [
            sum_preceding(k, m) for k, m in filtered_rows if k == key and m > n
        ]
        assert row["total"] == sum_preceding(key, n)
        assert row["previous"] == max(
            (m for k, m, _ in rows if k == key and m < n), default=None
        )
        assert row["least_total"] == min(
            (t for t in following_totals if t is not None), default=None
        )


def test_single_key_is_distributed_across_partitions(cluster_like):
    df = cluster_like.range(10_000).selectExpr("'hot' AS key", "id")
    result_df = (
        OrderedRows.of(df, ["key"], ["id"]).over_earlier(ahead=running_sum("1")).rows
    )
    partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.expr("bool_and(coalesce(ahead, 0) = id) AS right")
    )
    assert all(
        row_count < 3_000 and is_correct
        for row_count, is_correct in collect_sorted_rows(
            partition_stats_df, "rows", "right"
        )
    )


def test_highly_compressible_hot_key_partitions_are_not_coalesced(spark):
    key_expr = "if(id % 4 = 0, md5(CAST(id AS string)), 'hot') AS key"
    df = spark.range(20_000_000).where("id < 200000").selectExpr(key_expr, "id")
    result_df = (
        OrderedRows.of(df, ["key"], ["id"]).over_earlier(ahead=running_sum("1")).rows
    )
    partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("ahead").alias("hot_rows")
    )
    assert max(collect_sorted_rows(partition_stats_df, "hot_rows")) < (75_000,)


def test_only_hot_key_is_split_across_partitions(cluster_like):
    key_expr = "if(id < 20000, NULL, id div 4) AS key"
    df = cluster_like.range(30_000).selectExpr(key_expr, "id")
    result_df = (
        OrderedRows.of_table(
            df.union(df), ["key"], ["id"], lambda input_df: input_df.distinct()
        )
        .over_earlier(ahead=running_sum("1"))
        .where("id % 2 = 1")
        .over_later(next=running_min("id"))
        .rows.withColumn("place", F.expr("if(key IS NULL, id, id % 4)"))
        .withColumn("is_last", F.expr("place = if(key IS NULL, 19999, 3)"))
    )
    partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(key IS NULL) AS hot"),
        F.expr("count(key) AS cold"),
        F.expr(
            "bool_and(ahead <=> place AND next <=> if(is_last, NULL, id + 2)) AS right"
        ),
    )
    hot_counts, cold_counts, is_correct = zip(
        *collect_sorted_rows(partition_stats_df, "hot", "cold", "right")
    )
    assert (sum(hot_counts), sum(cold_counts)) == (10_000, 5_000) and all(is_correct)
    assert max(hot_counts) < 3_000 and not any(map(min, hot_counts, cold_counts))


def test_row_numbering_is_contiguous_and_handles_empty_input(cluster_like):
    ranked_df = with_row_number(cluster_like.range(300), ["id % 2", "-id"])
    expected = enumerate(sorted(range(300), key=lambda n: (n % 2, -n)), start=1)
    assert set(collect_sorted_rows(ranked_df)) == set(expected)
    assert (
        collect_sorted_rows(with_row_number(empty(cluster_like, {"id": "int"}), ["id"]))
        == []
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    roots_df = find_connected_components(
        create_literal_df(spark, edges, {"a": "int", "b": "int"})
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 300], 200
    )
    assert sorted(collect_sorted_rows(roots_df)) == sorted(expected.items())


def test_lookup_join_fills_unmatched_rows_and_preserves_matched_nulls(spark):
    df = create_literal_df(spark, [("a",), ("b",), ("c",), (None,)], {"key": "string"})
    lookup_df = create_literal_df(
        spark, [("a", "A"), ("b", None)], {"key": "string", "name": "string"}
    )
    joined_df = lookup_join(df, lookup_df, "key", blank=["name"])
    assert dict(collect_sorted_rows(joined_df)) == {
        "a": "A",
        "b": None,
        "c": "",
        None: "",
    }


@pytest.mark.parametrize(
    ("moment", "text"),
    [
        (datetime(2025, 4, 1, 0, 0, 0, 999), "2025-04-01 00:00:00.000"),
        (datetime(2025, 3, 9, 2, 30, 0, 120_000), "2025-03-09 02:30:00.120"),
        (datetime(1969, 12, 31, 23, 59, 59), "1969-12-31 23:59:59.000"),
    ],
)
def test_time_functions_use_utc_regardless_of_session_timezone(
    cluster_like, moment, text
):
    timestamp = times.timestamp_literal(moment)
    row = (
        cluster_like.range(1)
        .select(times.format_utc_timestamp(timestamp), times.utc_date(timestamp))
        .first()
    )
    assert tuple(row) == (text, date.fromisoformat(text[:10]))


def test_upsert_table_matches_reference_dict_across_snapshots_and_retries(
    spark, tmp_path
):
    rng = random.Random(0)
    schema = {"key": "int", "value": "int"}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], steps_per_snapshot=2)
    assert collect_sorted_rows(table.read()) == []
    expected = {}
    for step in range(6):
        replaced_keys = rng.sample(range(10), 6)
        upserts = {key: rng.choice([None, 1, 2]) for key in replaced_keys[:4]}
        keys_df = create_literal_df(spark, zip(replaced_keys), {"key": "int"})
        for _attempt in range(2 if step in (2, 3) else 1):
            upserts_df = create_literal_df(spark, upserts.items(), schema)
            table.write(step, upserts_df, replacing=table.after(step - 1, keys_df))
        expected = {
            key: value for key, value in expected.items() if key not in replaced_keys
        } | upserts
        assert collect_sorted_rows(table.read()) == sorted(expected.items(), key=repr)


def test_merge_returns_only_changed_rows(spark, tmp_path):
    schema = {"key": "string", "version": "int"}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])

    def merge(step, *rows):
        return collect_sorted_rows(
            table.merge(step, create_literal_df(spark, rows, schema), ["version"])
        )

    assert merge(0, ("a", 2), ("a", 1), ("b", 1)) == [("a", 2, 1), ("b", 1, 1)]
    assert merge(1, ("a", 1), ("b", 3), ("c", 1)) == [
        ("b", 1, -1),
        ("b", 3, 1),
        ("c", 1, 1),
    ]


def test_connected_components_size_estimate_does_not_grow_with_iterations(spark):
    roots_df = find_connected_components(
        spark.range(8, numPartitions=1).selectExpr("id", "id + 1")
    )
    assert collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 9)]
    assert estimate_input_bytes(roots_df) < 2**20
