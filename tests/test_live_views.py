"""Tests for streaming views across micro-batches, with a restart before each and one batch replay."""

import shutil
from pathlib import Path

import pytest

from rowtide.cli import JOBS
from rowtide.schema import (
    INVENTORY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    STOCK_MOVEMENTS,
)
from rowtide.sinks.scratch import checkpoint_eagerly
from rowtide.sources.messages import read_messages, stream_messages
from rowtide.sources.warehouse import Warehouse
from rowtide.streaming import landing
from rowtide.streaming.orders import PaymentMatches
from rowtide.streaming.payments import PaymentTotals
from rowtide.streaming.seller_mart import SellerMart
from rowtide.streaming.stock import InventoryMart, LowStockAlerts, SaleBursts
from tests.support import (
    assert_matches_sql_definition,
    at_minute,
    make_change_message,
    get_parquet_mtimes,
    write_messages,
    read_rows,
    make_version_row,
    collect_sorted_rows,
    write_warehouse,
)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch writes its output."""
    last_batch_id = max(
        int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")
    )
    for path in checkpoint_dir.glob(f"commits/*{last_batch_id}*"):
        path.unlink()


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_result_is_independent_of_batching_and_restarts(
    spark, hostile_dir, tmp_path, name
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    shutil.copytree(
        hostile_dir, input_dir, ignore=shutil.ignore_patterns("change_messages.parquet")
    )
    shuffled_messages = read_rows(f"{hostile_dir}/change_messages.parquet")
    for batch_index, batch in enumerate(
        [shuffled_messages[:700], shuffled_messages[650:-120], shuffled_messages[-130:]]
    ):
        if batch_index == 2:
            delete_last_commit(*output_dir.glob("*/progress"))
        result_df = JOBS[name](spark, write_messages(input_dir, batch), str(output_dir))
        assert_matches_sql_definition(result_df, name, input_dir)


def test_landing_table_can_be_used_as_streaming_source(spark, tmp_path):
    data_dir = write_messages(tmp_path, [make_change_message(ORDERS, "c", "o", 0)] * 3)
    assert JOBS["stream_dedupe_messages"](spark, data_dir, data_dir).count() == 1
    assert collect_sorted_rows(
        JOBS["stream_current_orders"](spark, f"{data_dir}/landing"), "order_id"
    ) == [("o",)]


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that applies messages as a view's next micro-batch and collects the given columns."""
    batch_ids = iter(range(100))

    def apply_batch(view, columns, *messages):
        batch_id = next(batch_ids)
        batch_df = read_messages(
            spark, write_messages(tmp_path / f"batch{batch_id}", messages)
        )
        view.apply(checkpoint_eagerly(view.select(batch_df)), batch_id)
        return collect_sorted_rows(view.read(), *columns)

    return apply_batch


def test_late_sale_merges_bursts_and_correction_splits_them(spark, tmp_path, feed):
    def make_sale(key, offset, minute):
        fields = {"product_id": "p", "movement_type": "SALE", "quantity_delta": -2}
        return make_change_message(STOCK_MOVEMENTS, "c", key, offset, minute, **fields)

    view = SaleBursts(spark, str(tmp_path))
    columns = ("sale_count", "units_sold")
    initial_sales = [
        make_sale(str(minute), minute, minute) for minute in (0, 1, 11, 12)
    ]
    assert feed(view, columns, *initial_sales) == [(2, 4), (2, 4)]
    assert feed(view, columns, make_sale("late", 20, 6)) == [(5, 10)]
    assert feed(view, columns, make_sale("late", 21, -60)) == [(2, 4), (2, 4)]


def test_late_change_backdates_or_adds_low_stock_alert(spark, tmp_path, feed):
    def make_stock_update(minute, quantity):
        fields = {"quantity_on_hand": quantity, "low_stock_threshold": 5}
        return make_change_message(INVENTORY, "u", "i", minute, minute, **fields)

    view = LowStockAlerts(spark, str(tmp_path))
    columns = ("kafka_offset", "stock_level")
    assert feed(view, columns, make_stock_update(5, 3), make_stock_update(6, 0)) == [
        (5, "low"),
        (6, "out"),
    ]
    assert feed(view, columns, make_stock_update(1, 4)) == [(1, "low"), (6, "out")]
    assert feed(view, columns, make_stock_update(3, 50), make_stock_update(7, 0)) == [
        (1, "low"),
        (5, "low"),
        (6, "out"),
    ]


def test_late_arriving_payment_marks_timed_out_order_as_paid(spark, tmp_path, feed):
    view = PaymentMatches(spark, str(tmp_path))
    payment_at_deadline = make_change_message(
        PAYMENTS, "u", "p", 1, 30, order_id="o", payment_status="SUCCESS"
    )
    order_messages = [
        make_change_message(ORDERS, "c", "o", 0),
        make_change_message(ORDERS, "u", "other", 1, 30),
    ]
    assert feed(view, ["outcome"], *order_messages) == [("waiting",)]
    assert feed(
        view, ["outcome"], make_change_message(PAYMENTS, "c", "other", 0, 31)
    ) == [("timed_out",)]
    assert feed(view, ["outcome"], payment_at_deadline) == [("paid",)]


def test_waiting_state_retains_only_pending_orders(spark, tmp_path, feed):
    view = PaymentMatches(spark, str(tmp_path))
    columns = ("order_id", "outcome")
    order_messages = [
        make_change_message(ORDERS, "c", key, minute, minute)
        for key, minute in zip("abc", (0, 1, 20))
    ]
    feed(view, columns, *order_messages)
    payment_message = make_change_message(
        PAYMENTS, "c", "p", 0, 31, order_id="b", payment_status="SUCCESS"
    )
    assert feed(view, columns, payment_message) == [
        ("a", "timed_out"),
        ("b", "paid"),
        ("c", "waiting"),
    ]
    assert collect_sorted_rows(view.waiting.read(), "order_id") == [("c",)]


def test_status_change_retracts_payment_and_its_timestamp_from_previous_status(
    spark, tmp_path, feed
):
    def make_payment(key, minute, status):
        fields = {
            "payment_status": status,
            "amount": "5",
            "updated_at": at_minute(minute).isoformat(),
        }
        return make_change_message(PAYMENTS, "u", key, minute, minute, **fields)

    view = PaymentTotals(spark, str(tmp_path))
    feed(view, [], make_payment("a", 1, "PENDING"), make_payment("b", 2, "PENDING"))
    assert feed(view, [], make_payment("b", 3, "SUCCESS")) == [
        ("PENDING", 1, 5, at_minute(1)),
        ("SUCCESS", 1, 5, at_minute(3)),
    ]
    assert feed(view, [], make_payment("a", 4, "SUCCESS")) == [
        ("SUCCESS", 2, 10, at_minute(4))
    ]


def test_dimension_changes_update_inventory_mart_without_inventory_messages(
    spark, tmp_path, feed
):
    warehouse_dir = write_warehouse(
        tmp_path / "start",
        inventory=[make_version_row(INVENTORY, "i", product_id="p")],
        sellers=[make_version_row(SELLERS, "s", seller_name="Old")],
    )
    view = InventoryMart(spark, str(tmp_path), Warehouse.open(spark, warehouse_dir))
    view.prepare()
    columns = ("sku", "seller_name")
    assert collect_sorted_rows(view.read(), *columns) == [("", "")]
    assert feed(
        view, columns, make_change_message(PRODUCTS, "c", "p", 0, 1, seller_id="s")
    ) == [(None, "Old")]
    assert feed(
        view, columns, make_change_message(SELLERS, "u", "s", 0, 2, seller_name="New")
    ) == [(None, "New")]
    assert feed(view, columns, make_change_message(PRODUCTS, "d", "p", 1, 3)) == []


def test_incremental_update_rewrites_only_affected_sellers(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path / "start",
        sellers=[make_version_row(SELLERS, key) for key in "abc"],
        orders=[make_version_row(ORDERS, "o", seller_id="a", order_status="PAID")],
        payments=[
            make_version_row(
                PAYMENTS, "p", order_id="o", payment_status="SUCCESS", amount=40
            )
        ],
    )
    reassigned_order = make_change_message(
        ORDERS, "u", "o", 0, 1, seller_id="b", order_status="PAID"
    )
    increment_df = read_messages(
        spark, write_messages(tmp_path / "inbox", [reassigned_order])
    )
    mart = SellerMart(spark, str(tmp_path / "mart"))
    mart.start(Warehouse.open(spark, warehouse_dir))
    mart.apply("first/move", increment_df)

    revenue_changes = collect_sorted_rows(
        mart.with_change_since_start(), "seller_id", "net_revenue_change"
    )
    assert revenue_changes == [("a", -40), ("b", 40), ("c", 0)]
    assert collect_sorted_rows(mart.read().where("total_orders = 1"), "seller_id") == [
        ("b",)
    ]
    written_rows = read_rows(tmp_path / "mart/sellers/steps/00000001")
    assert sorted(row["seller_id"] for row in written_rows) == ["a", "b"]

    mtimes_before = get_parquet_mtimes(tmp_path / "mart")
    mart.start(Warehouse.open(spark, warehouse_dir))
    mart.apply("first/move", increment_df)
    assert mart.applied() == ["start", "first/move"]
    assert get_parquet_mtimes(tmp_path / "mart") == mtimes_before
    mart.apply("the same under another name", increment_df)
    assert collect_sorted_rows(mart.read(), "seller_id", "net_revenue") == [
        ("a", 0),
        ("b", 40),
        ("c", 0),
    ]


def test_applies_only_weeks_with_new_messages(cluster_like, tmp_path):
    def make_order(offset, week):
        fields = {"seller_id": "s", "order_status": "PAID"}
        return make_change_message(
            ORDERS, "c", str(offset), offset, week * 7 * 24 * 60, **fields
        )

    def apply_messages(*messages):
        mart.apply_weekly(
            read_messages(cluster_like, write_messages(tmp_path / "inbox", messages))
        )
        return collect_sorted_rows(mart.read(), "total_orders")

    warehouse_dir = write_warehouse(
        tmp_path / "start", sellers=[make_version_row(SELLERS, "s")]
    )
    mart = SellerMart(cluster_like, str(tmp_path / "mart"))
    mart.start(Warehouse.open(cluster_like, warehouse_dir))
    assert apply_messages(make_order(0, week=0), make_order(1, week=1)) == [(2,)]
    assert apply_messages(make_order(2, week=0)) == apply_messages() == [(3,)]
    assert mart.applied()[1:] == [
        "week-2025-03-17-of-1-messages",
        "week-2025-03-24-of-1-messages",
        "week-2025-03-17-of-2-messages",
    ]


def test_landing_skips_caching_and_scales_partitions_with_input_size(
    cluster_like, tmp_path, monkeypatch
):
    was_cached = []

    class LandingTableSpy(landing.LandingTable):
        def apply(self, batch_df, batch_id):
            was_cached.append(batch_df.is_cached)
            super().apply(batch_df, batch_id)

    monkeypatch.setattr(landing, "_STORED_BYTES_PER_TASK", 500)
    input_dir = write_messages(
        tmp_path, [make_change_message(ORDERS, "c", f"o{n}", n) for n in range(200)] * 2
    )
    view = LandingTableSpy(cluster_like, str(tmp_path / "landed"))
    landing_df = view.follow(stream_messages(cluster_like, input_dir))
    assert collect_sorted_rows(landing_df) == collect_sorted_rows(
        read_messages(cluster_like, input_dir).distinct()
    )
    assert was_cached == [False]
    assert len(landing_df.inputFiles()) > int(
        cluster_like.conf.get("spark.sql.shuffle.partitions")
    )
