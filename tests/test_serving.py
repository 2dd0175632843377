"""Test the marts against hand-calculated results, and the jobs that persist serving outputs."""

import logging
import shutil

import pytest

from rowtide.monitoring.jobs import health_check, health_page_refresh, health_report
from rowtide.plans import jobs
from rowtide.quality import jobs as quality
from rowtide.schema import INVENTORY, ORDERS, PAYMENTS, PRODUCTS, REFUNDS, SELLERS
from rowtide.sinks.generations import read_published
from rowtide.sinks.logs import QUALITY_RESULTS
from tests.support import (
    assert_matches_sql_definition,
    assert_tables_equal,
    at_minute,
    run_sql,
    make_version_row,
    collect_sorted_rows,
    write_warehouse,
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    def make_payment_row(payment_id, order_id, amount):
        return make_version_row(
            PAYMENTS,
            payment_id,
            order_id=order_id,
            amount=amount,
            payment_status="SUCCESS",
        )

    def make_refund_row(refund_id, order_id, amount):
        fields = {
            "order_id": order_id,
            "refund_amount": amount,
            "refund_status": "COMPLETED",
        }
        return make_version_row(REFUNDS, refund_id, **fields)

    def make_inventory_row(product_id, quantity):
        return make_version_row(
            INVENTORY, product_id, product_id=product_id, quantity_on_hand=quantity
        )

    return write_warehouse(
        tmp_path_factory.mktemp("shop"),
        sellers=[
            make_version_row(SELLERS, "busy", seller_name="Busy", status="ACTIVE"),
            make_version_row(SELLERS, "idle", status="ACTIVE"),
            make_version_row(
                SELLERS, "unlucky", status="ACTIVE", deleted_at=at_minute(0)
            ),
        ],
        orders=[
            make_version_row(ORDERS, "split", seller_id="busy", order_status="PAID"),
            make_version_row(
                ORDERS, "undone", 0, seller_id="unlucky", order_status="PAID"
            ),
            make_version_row(
                ORDERS, "undone", 1, seller_id="unlucky", order_status="CANCELLED"
            ),
            make_version_row(ORDERS, "erased", 1, seller_id="idle", is_deleted=1),
            make_version_row(
                ORDERS, "erased", 0, seller_id="idle", ingested_at=at_minute(9)
            ),
        ],
        payments=[
            make_payment_row("a", "split", 10),
            make_payment_row("b", "split", 20),
            make_payment_row("c", "undone", 97),
        ],
        refunds=[
            make_refund_row("a", "split", 3),
            make_refund_row("b", "split", 4),
            make_refund_row("c", "undone", 97),
        ],
        products=[
            make_version_row(PRODUCTS, "listed", seller_id="busy"),
            make_version_row(PRODUCTS, "retired", deleted_at=at_minute(0)),
        ],
        inventory=[
            make_inventory_row("listed", 0),
            make_inventory_row("retired", 0),
            make_inventory_row("unknown", -2),
        ],
    )


def test_seller_metrics_with_and_without_double_counting(spark, shop):
    assert collect_sorted_rows(
        jobs.mart_seller_performance(spark, shop).drop("seller_name")
    ) == [
        ("busy", 4, 0, 60, 14, 46),
        ("idle", 1, 0, 0, 0, 0),
        ("unlucky", 0, 1, 0, 97, -97),
    ]
    assert collect_sorted_rows(
        jobs.mart_seller_performance_corrected(spark, shop).drop("seller_name")
    ) == [
        ("busy", 1, 0, 30, 7, 23),
        ("idle", 0, 0, 0, 0, 0),
        ("unlucky", 0, 1, 0, 97, -97),
    ]


def test_serving_views_can_be_queried_without_materialization(spark, shop):
    deleted_df = jobs.sql(
        spark, shop, "SELECT order_id FROM current_orders WHERE is_deleted = 1"
    )
    assert collect_sorted_rows(deleted_df) == [("erased",)]
    assert collect_sorted_rows(spark.sql("SELECT * FROM mart_executive_overview")) == [
        (2, 1, 3, 30, 104, 2)
    ]
    inventory_sql = (
        "SELECT product_id, seller_name, is_out_of_stock FROM mart_realtime_inventory"
    )
    assert collect_sorted_rows(spark.sql(f"{inventory_sql} WHERE is_low_stock")) == [
        ("listed", "Busy", True),
        ("unknown", "", False),
    ]


def test_quality_runs_append_and_backfills_overwrite_their_own_results(
    spark, shop, tmp_path
):
    output_dir = str(tmp_path)
    assert quality.recent_quality_results(spark, shop, results_dir=output_dir).isEmpty()
    for _ in range(2):
        assert quality.quality_check_run(spark, shop, output_dir).count() == 5
        assert quality.quality_history_backfill(spark, shop, output_dir).count() == 5
    assert QUALITY_RESULTS.read(spark, output_dir).count() == 15


def test_health_check_warns_and_returns_defaults_when_logs_are_missing(
    spark, tmp_path, caplog
):
    assert collect_sorted_rows(health_check(spark, str(tmp_path))) == [
        (0, 0, "no events", 0, 0)
    ]
    assert [record.levelname for record in caplog.records] == ["WARNING"] * 3


def test_health_page_is_built_from_stored_logs(spark, hostile_dir, tmp_path, caplog):
    logs_dir = str(tmp_path)
    page_dir = f"{tmp_path}/health_page"
    with caplog.at_level(logging.INFO, "rowtide"):
        health_report(spark, hostile_dir, logs_dir)
    assert caplog.text.count("raw events") == 10

    shared_columns = ["raw_events", "latest_event", "failed_events", "quality_failures"]
    expected_sql = f"SELECT {', '.join(shared_columns)}, 0::BIGINT AS unavailable_outputs FROM health_report"
    metrics_df = health_page_refresh(spark, logs_dir, logs_dir)
    assert_tables_equal(
        metrics_df.select(*shared_columns, "unavailable_outputs"),
        run_sql(expected_sql, hostile_dir),
    )
    for name in ("topic_freshness", "recent_processor_log"):
        assert_matches_sql_definition(
            read_published(spark, page_dir, name), name, hostile_dir
        )
