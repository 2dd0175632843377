"""Tests for model quality on held-out data and for data leakage from after the training cutoff."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.functions.times import timestamp_literal
from rowtide.models import cancellation, demand, jobs
from rowtide.schema import ORDERS, PAYMENTS, STOCK_MOVEMENTS
from rowtide.sinks.generations import read_published
from rowtide.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    at_minute,
    records,
    run_sql,
    make_version_row,
    collect_sorted_rows,
    write_warehouse,
)

LABELS_SQL = """
SELECT order_id,
    coalesce(first(payment_method ORDER BY p.created_at NULLS LAST, payment_id), '')
        AS first_method,
    order_status = 'CANCELLED' AS cancelled
FROM fact_orders o LEFT JOIN fact_payments p USING (order_id)
WHERE o.created_at >= TIMESTAMPTZ '2025-02-24 00:00:00+00'
GROUP BY order_id, order_status
"""

WEEKS_SQL = """
SELECT product_id,
    CAST(-sum(if(week = -1, quantity_delta, 0)) AS BIGINT) AS last_week_units,
    CAST(-sum(if(week = 0, quantity_delta, 0)) AS BIGINT) AS actual_units
FROM (
    SELECT *, floor((epoch(created_at) - epoch(TIMESTAMP '2025-03-10')) / 604800) AS week
    FROM fact_inventory_movements WHERE movement_type = 'SALE' AND quantity_delta < 0
)
GROUP BY product_id HAVING min(week) < 0
"""


def overwrite_column_from_cutoff(warehouse, cutoff, table, column, value) -> Warehouse:
    """Return a warehouse with `column` set to `value` in `table` rows created at or after the cutoff."""
    updated_col = F.when(
        F.col("created_at") >= timestamp_literal(cutoff), value
    ).otherwise(F.col(column))
    updated_df = warehouse.versions(table).withColumn(column, updated_col)
    return Warehouse(
        lambda requested_table: (
            updated_df
            if requested_table is table
            else warehouse.versions(requested_table)
        )
    )


@pytest.fixture(scope="module")
def trained(spark, large_sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("model"))
    scores_df = jobs.order_cancellation_model(spark, large_sample_dir, output_dir)
    return scores_df, f"{output_dir}/cancellation_model"


def test_cancellation_auc_beats_payment_method_baseline(spark, trained):
    scores_df, model_dir = trained
    rows = collect_sorted_rows(scores_df, "cancelled", "cancel_probability")
    positives, negatives = (
        [p for label, p in rows if label is target] for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = dict(collect_sorted_rows(read_published(spark, model_dir, "quality")))
    assert auc["model"] == pytest.approx(u_statistic / len(positives) / len(negatives))
    assert auc["model"] > auc["method_rate"] + 0.05
    assert all(0 <= p <= 1 for _, p in rows)


def test_reloaded_cancellation_model_reproduces_scores(
    spark, large_sample_dir, trained
):
    scores_df, model_dir = trained
    orders_df = cancellation.build_labelled_orders(
        Warehouse.open(spark, large_sample_dir)
    ).drop("cancelled")
    rescored_df = cancellation.CancellationModel.load(spark, model_dir).score(orders_df)
    columns = ("order_id", "cancel_probability")
    assert set(collect_sorted_rows(scores_df, *columns)) <= set(
        collect_sorted_rows(rescored_df, *columns)
    )


def test_post_cutoff_labels_do_not_leak_into_cancellation_scores(
    spark, large_sample_dir, trained, tmp_path
):
    cutoff = jobs.CANCELLATION_CUTOFF
    columns = ("order_id", "cancel_probability")
    warehouse = Warehouse.open(spark, large_sample_dir)
    modified_warehouse = overwrite_column_from_cutoff(
        warehouse, cutoff, ORDERS, "order_status", "CANCELLED"
    )
    scores_df = cancellation.train_and_score(
        spark, modified_warehouse, cutoff, str(tmp_path)
    )
    assert dict(collect_sorted_rows(scores_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(trained[0], *columns))
    )


def test_forecasts_beat_both_baselines_without_leakage(
    spark, large_sample_dir, tmp_path
):
    forecasts_df = jobs.product_demand_forecast(spark, large_sample_dir, str(tmp_path))
    [msle] = records(read_published(spark, f"{tmp_path}/demand_model", "quality"))
    rows = collect_sorted_rows(forecasts_df, "forecast_units", "actual_units")
    squared_log_errors = [
        (math.log1p(predicted) - math.log1p(actual)) ** 2 for predicted, actual in rows
    ]
    assert msle["model"] == pytest.approx(
        sum(squared_log_errors) / len(squared_log_errors)
    )
    assert msle["model"] < 0.8 * min(msle["last_week"], msle["always_zero"])

    cutoff = jobs.DEMAND_CUTOFF
    columns = ("product_id", "forecast_units")
    warehouse = Warehouse.open(spark, large_sample_dir)
    modified_warehouse = overwrite_column_from_cutoff(
        warehouse, cutoff, STOCK_MOVEMENTS, "quantity_delta", -1000
    )
    reforecast_df = demand.train_and_forecast(
        spark, modified_warehouse, cutoff, str(tmp_path)
    )
    assert dict(collect_sorted_rows(reforecast_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(forecasts_df, *columns))
    )


def test_model_learns_high_seller_cancellation_rate(spark, tmp_path):
    rng = random.Random(0)

    def make_order(index):
        seller = rng.choice(["flaky", "steady", "sound"])
        cancelled = rng.random() < (0.7 if seller == "flaky" else 0.05)
        return make_version_row(
            ORDERS,
            str(index),
            seller_id=seller,
            customer_id=str(index),
            order_status=(
                "CANCELLED" if cancelled else rng.choice(["PAID", "cancelled"])
            ),
            order_total=rng.choice([-5, 0, 30]),
            created_at=None if index % 50 == 0 else at_minute(index - 400),
        )

    data_dir = write_warehouse(
        tmp_path, orders=[make_order(index) for index in range(600)] * 2
    )
    assert (
        jobs.order_cancellation_model(
            spark, data_dir, data_dir, cutoff=at_minute(0)
        ).count()
        == 196
    )
    auc = dict(
        collect_sorted_rows(
            read_published(spark, f"{data_dir}/cancellation_model", "quality")
        )
    )
    assert auc["method_rate"] == 0.5 and auc["model"] > 0.75


def test_forecast_is_robust_to_outlier_weeks(spark, tmp_path):
    rng = random.Random(0)
    minutes_per_week = 7 * 24 * 60
    typical_units = {str(product): rng.randint(1, 40) for product in range(40)}

    def make_sale(product, weeks_back, units, **overrides):
        fields = {
            "movement_type": "SALE",
            "created_at": at_minute(-weeks_back * minutes_per_week),
            **overrides,
        }
        key = f"{product}/{weeks_back}/{units}"
        return make_version_row(
            STOCK_MOVEMENTS, key, product_id=product, quantity_delta=-units, **fields
        )

    sales = [
        make_sale(product, weeks_back, units * (20 if rng.random() < 0.05 else 1))
        for product, units in typical_units.items()
        for weeks_back in range(1, 11)
    ]
    ignored_sales = [
        make_sale("0", 1, 9999, created_at=None),
        make_sale("0", 1, -9999),
        make_sale("new", 0, 1),
    ]
    data_dir = write_warehouse(
        tmp_path, stock_movements=[*sales, make_sale("1", 1, 500), *ignored_sales]
    )
    forecasts_df = jobs.product_demand_forecast(spark, data_dir, cutoff=at_minute(0))
    predicted = dict(collect_sorted_rows(forecasts_df, "product_id", "forecast_units"))
    assert predicted.keys() == typical_units.keys()
    assert all(
        units / 3 < predicted[product] < units * 3
        for product, units in typical_units.items()
    )


def test_models_handle_edge_case_data(cluster_like, hostile_dir):
    scores_df = jobs.order_cancellation_model(cluster_like, hostile_dir)
    assert_tables_equal(
        scores_df.drop("cancel_probability"), run_sql(LABELS_SQL, hostile_dir)
    )
    assert all(
        0 <= p <= 1 for (p,) in collect_sorted_rows(scores_df, "cancel_probability")
    )
    forecasts_df = jobs.product_demand_forecast(cluster_like, hostile_dir)
    assert_tables_equal(
        forecasts_df.drop("forecast_units"), run_sql(WEEKS_SQL, hostile_dir)
    )
    assert all(
        0 <= units < math.inf
        for (units,) in collect_sorted_rows(forecasts_df, "forecast_units")
    )


def test_scores_every_order_when_training_set_is_empty(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, orders=[make_version_row(ORDERS, "first", created_at=at_minute(0))]
    )
    assert collect_sorted_rows(jobs.order_cancellation_model(spark, data_dir)) == [
        ("first", "", False, 0.0)
    ]


def test_detects_volume_spike_and_stalls_despite_daily_seasonality(spark, tmp_path):
    rng, num_hours = random.Random(0), 21 * 24
    injected_anomalies = {200: 400, 300: 0, num_hours - 1: 0}
    baseline_counts = {
        hour: (60 if hour % 24 > 8 else 3) + rng.randint(-3, 3)
        for hour in range(num_hours)
    }
    rows = [
        make_version_row(ORDERS, "o", 60 * hour)
        for hour in Counter(baseline_counts | injected_anomalies).elements()
    ]
    last_write = make_version_row(PAYMENTS, "p", 60 * (num_hours - 1))
    data_dir = write_warehouse(tmp_path, orders=rows, payments=[last_write])

    scores_df = jobs.change_volume_anomalies(spark, data_dir)
    assert scores_df.where("source_table = 'orders'").count() == num_hours
    assert dict(
        collect_sorted_rows(
            scores_df.where("anomaly IS NOT NULL"), "hour_start", "anomaly"
        )
    ) == {
        at_minute(60 * hour): "flood" if count else "stall"
        for hour, count in injected_anomalies.items()
    }


def test_outlier_timestamp_adds_one_gap_row_without_flagging_other_hours(
    spark, tmp_path
):
    rows = [make_version_row(ORDERS, "o", 60 * hour) for hour in range(14 * 24)] * 30
    outlier_row = make_version_row(ORDERS, "o", -55 * 365 * 24 * 60)
    scores_df = jobs.change_volume_anomalies(
        spark, write_warehouse(tmp_path, orders=[*rows, outlier_row])
    )
    hourly_labels = collect_sorted_rows(scores_df, "hour_start", "anomaly")
    assert len(hourly_labels) == 14 * 24 + 2
    assert all(
        anomaly is None
        for hour_start, anomaly in hourly_labels
        if hour_start >= at_minute(0)
    )


def test_training_uses_all_prior_weeks_and_old_sales_affect_forecast(spark, tmp_path):
    def make_sale(product, weeks_back):
        fields = {
            "movement_type": "SALE",
            "created_at": at_minute(-weeks_back * 7 * 24 * 60),
        }
        key = f"{product}/{weeks_back}"
        return make_version_row(
            STOCK_MOVEMENTS, key, product_id=product, quantity_delta=-50, **fields
        )

    sales = [
        make_sale(product, weeks_back)
        for product in ("old", "new")
        for weeks_back in (1, 2)
    ]
    data_dir = write_warehouse(tmp_path, stock_movements=[*sales, make_sale("old", 20)])
    examples_df = demand.build_training_examples(
        demand.compute_weekly_sales(Warehouse.open(spark, data_dir), at_minute(0))
    )
    assert examples_df.where("product_id = 'old' AND week > 0").count() == 19
    forecasts_df = jobs.product_demand_forecast(spark, data_dir, cutoff=at_minute(0))
    assert len(set(collect_sorted_rows(forecasts_df, "forecast_units"))) == 2
