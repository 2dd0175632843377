"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rowtide.monitoring import jobs
from rowtide.monitoring.writes import estimate_distinct_changed_keys
from rowtide.schema import ORDERS, TABLES
from rowtide.sources.warehouse import Warehouse
from tests.support import (
    write_messages,
    to_epoch_ms,
    make_message,
    read_rows,
    records,
    collect_sorted_rows,
)


@pytest.fixture(params=["hostile_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_writes_by_table_and_date(data_dir: str) -> dict[tuple, list[tuple[str, int]]]:
    """Return each row's key and ingest delay in ms, grouped by table and ingest date."""
    daily_writes = defaultdict(list)
    for table in TABLES:
        for row in read_rows(f"{data_dir}/cur_{table.name}.parquet"):
            delay_ms = to_epoch_ms(row["ingested_at"]) - row["version"] // 100_000
            daily_writes[table.name, row["ingested_at"].date()].append(
                (row[table.key], delay_ms)
            )
    return dict(daily_writes)


def test_delay_percentile_rank_error_is_within_half_a_percent(cluster_like, data_dir):
    daily_writes = group_writes_by_table_and_date(data_dir)
    estimates = records(jobs.approx_ingest_delay_percentiles(cluster_like, data_dir))
    assert len(estimates) == len(daily_writes)
    for row in estimates:
        delays = sorted(
            delay_ms
            for _, delay_ms in daily_writes[row["source_table"], row["ingest_date"]]
        )
        assert (row["row_count"], row["max_ms"]) == (len(delays), delays[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            assert estimate in delays
            assert 100 * bisect_left(delays, estimate) / len(delays) <= percentile + 0.5
            assert (
                100 * bisect_right(delays, estimate) / len(delays) >= percentile - 0.5
            )


def test_distinct_key_estimates_are_within_five_percent(cluster_like, data_dir):
    daily_writes = group_writes_by_table_and_date(data_dir)
    estimates = records(jobs.approx_distinct_changed_keys(cluster_like, data_dir))
    assert len(estimates) == len(daily_writes)
    for row in estimates:
        table, date = row["source_table"], row["ingest_date"]
        assert row["row_count"] == len(daily_writes[table, date])
        for column, window_days in (("keys_day", 1), ("keys_week", 7)):
            window_writes = [
                daily_writes.get((table, date - timedelta(days_ago)), [])
                for days_ago in range(window_days)
            ]
            exact_count = len({key for writes in window_writes for key, _ in writes})
            assert abs(row[column] - exact_count) <= 0.05 * exact_count


def test_high_cardinality_estimates_are_unaffected_by_duplicate_keys(spark):
    def estimate_key_counts(rows_per_key):
        orders_df = spark.range(
            100_000 * rows_per_key, numPartitions=rows_per_key
        ).selectExpr(
            "CAST(id % 100000 AS string) AS order_id",
            "id AS version",
            "timestamp_millis(0) AS ingested_at",
        )
        empty_warehouse = Warehouse.without_rows(spark)
        warehouse = Warehouse(
            lambda table: (
                orders_df if table is ORDERS else empty_warehouse.versions(table)
            )
        )
        return collect_sorted_rows(
            estimate_distinct_changed_keys(warehouse), "keys_day", "keys_week"
        )

    [(daily_estimate, weekly_estimate)] = estimate_key_counts(1)
    assert daily_estimate == weekly_estimate == pytest.approx(100_000, rel=0.05)
    assert estimate_key_counts(3) == [(daily_estimate, weekly_estimate)]


def test_detects_hot_keys_when_cardinality_far_exceeds_sketch_capacity(spark, tmp_path):
    key_counts = Counter({"flood": 33_000, "hot": 200, "warm": 99})
    keys = [
        *key_counts.elements(),
        *map(str, range(100_000 - key_counts.total())),
        *[None] * 5_000,
    ]
    rows = [
        {**make_message(None, offset), "message_key": key}
        for offset, key in enumerate(keys)
    ]
    for batch_index in range(3):
        write_messages(tmp_path, rows[batch_index::3])

    hot_keys = records(jobs.approx_hot_keys(spark, str(tmp_path)))
    assert sorted(row["message_key"] for row in hot_keys) == ["flood", "hot"]
    for row in hot_keys:
        assert row["topic_rows"] == 100_000
        assert abs(row["estimated_rows"] - key_counts[row["message_key"]]) <= 100


def test_in_small_topics_every_key_is_hot_and_counted_exactly(spark, hostile_dir):
    rows = read_rows(f"{hostile_dir}/change_messages.parquet")
    exact_counts = Counter(
        (row["kafka_topic"], row["message_key"]) for row in rows if row["message_key"]
    )
    hot_keys = collect_sorted_rows(jobs.approx_hot_keys(spark, hostile_dir))
    assert {
        (topic, key): estimate for topic, key, estimate, _ in hot_keys
    } == exact_counts
