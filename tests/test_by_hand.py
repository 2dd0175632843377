"""Job tests on small change histories with hand-computed expected results."""

from rowtide.cli import JOBS
from rowtide.schema import (
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    SELLERS,
)
from tests.support import (
    at_minute,
    make_change_message,
    write_messages,
    to_epoch_ms,
    make_message,
    make_version_row,
    collect_sorted_rows,
    write_warehouse,
)

MINUTES_PER_DAY = 24 * 60
APRIL_OFFSET_MINUTES = 20 * MINUTES_PER_DAY


def test_end_to_end_from_change_messages_to_marts(spark, tmp_path):
    events = [
        (SELLERS, "r", "s", dict(seller_name="Shop", status="ACTIVE")),
        (PRODUCTS, "r", "p", dict(seller_id="s")),
        (
            INVENTORY,
            "r",
            "i",
            dict(product_id="p", quantity_on_hand=9, low_stock_threshold=5),
        ),
        (ORDERS, "c", "kept", dict(seller_id="s", order_status="PAID")),
        (ORDERS, "c", "undone", dict(seller_id="s", order_status="PAID")),
        (ORDERS, "c", "erased", dict(seller_id="s", order_status="CREATED")),
        (
            PAYMENTS,
            "c",
            "a",
            dict(order_id="kept", payment_status="SUCCESS", amount="30"),
        ),
        (
            PAYMENTS,
            "c",
            "b",
            dict(order_id="undone", payment_status="SUCCESS", amount="50"),
        ),
        (
            INVENTORY,
            "u",
            "i",
            dict(product_id="p", quantity_on_hand=4, low_stock_threshold=5),
        ),
        (ORDERS, "u", "undone", dict(seller_id="s", order_status="CANCELLED")),
        (
            PAYMENTS,
            "u",
            "b",
            dict(order_id="undone", payment_status="REFUNDED", amount="50"),
        ),
        (
            REFUNDS,
            "c",
            "r",
            dict(order_id="undone", refund_status="COMPLETED", refund_amount="50"),
        ),
        (ORDERS, "d", "erased", {}),
    ]
    messages = [
        make_change_message(table, op, key, n, n, **row)
        for n, (table, op, key, row) in enumerate(events)
    ]
    data_dir = write_messages(tmp_path, messages)
    JOBS["ingest_change_stream"](spark, data_dir, data_dir)
    assert collect_sorted_rows(JOBS["mart_executive_overview"](spark, data_dir)) == [
        (2, 1, 1, 30, 50, 1)
    ]
    sellers_df = JOBS["mart_seller_performance"](spark, data_dir)
    assert collect_sorted_rows(sellers_df) == [("s", "Shop", 1, 1, 30, 50, -20)]
    inventory_df = JOBS["mart_realtime_inventory"](spark, data_dir)
    assert collect_sorted_rows(
        inventory_df, "seller_name", "quantity_on_hand", "is_low_stock"
    ) == [("Shop", 4, True)]


def test_version_is_late_only_if_first_ingested_after_newer_version(spark, tmp_path):
    timings = [(0, 0), (0, 9), (1, 5), (2, 3), (3, 3)]
    rows = [
        make_version_row(ORDERS, "o", committed, ingested_at=at_minute(ingested))
        for committed, ingested in timings
    ]
    late_df = JOBS["late_version_arrivals"](
        spark, write_warehouse(tmp_path, orders=rows)
    )
    columns = ("first_ingested_at", "overtaken_at", "late_by_ms")
    assert collect_sorted_rows(late_df, *columns) == [
        (at_minute(5), at_minute(3), 120_000)
    ]


def test_lag_snapshots_and_quality_results_are_partitioned_by_month(spark, tmp_path):
    write_warehouse(
        tmp_path,
        orders=[
            make_version_row(ORDERS, "o", minute)
            for minute in (0, APRIL_OFFSET_MINUTES)
        ],
    )
    data_dir = write_messages(
        tmp_path,
        [make_message(None, 0), make_message(None, 1, minute=APRIL_OFFSET_MINUTES)],
    )
    JOBS["consumer_lag_snapshots"](spark, data_dir, data_dir)
    JOBS["quality_history_backfill"](spark, data_dir, data_dir)
    for table_name in ("offset_snapshots", "quality_results"):
        months = sorted(path.name[-6:] for path in (tmp_path / table_name).glob("*=*"))
        assert months == ["202503", "202504"]


def test_status_duration_starts_at_first_version_with_that_status(spark, tmp_path):
    def make_order(key, minute, status, **fields):
        return make_version_row(ORDERS, key, minute, order_status=status, **fields)

    rows = [
        *(make_order(key, 0, "CREATED") for key in "abc"),
        *(make_order(key, minute, "PAID") for key, minute in zip("abc", (1, 2, 9))),
        make_order("c", 5, "CREATED"),
        make_order("a", 4, "PAID", is_deleted=1),
    ]
    data_dir = write_warehouse(tmp_path, orders=rows)
    assert collect_sorted_rows(JOBS["order_status_durations"](spark, data_dir)) == [
        ("CREATED", "PAID", 3, 240_000, 120_000, 540_000, 540_000),
        ("PAID", "(deleted)", 1, 180_000, 180_000, 180_000, 180_000),
    ]


def test_product_validity_interval_closes_on_price_change_or_delete(spark, tmp_path):
    rows = [
        make_version_row(PRODUCTS, "p", 0, price=5),
        make_version_row(PRODUCTS, "p", 1, price=5, updated_at=at_minute(1)),
        make_version_row(PRODUCTS, "p", 2, price=60),
        make_version_row(PRODUCTS, "p", 2, price=6, ingested_at=at_minute(9)),
        make_version_row(PRODUCTS, "p", 3, price=6, deleted_at=at_minute(3)),
        make_version_row(PRODUCTS, "p", 4, price=6),
    ]
    intervals_df = JOBS["product_history_intervals"](
        spark, write_warehouse(tmp_path, products=rows)
    )
    assert collect_sorted_rows(
        intervals_df, "price", "valid_from", "valid_to", "is_current"
    ) == [
        (5, at_minute(0), at_minute(2), False),
        (6, at_minute(2), at_minute(3), False),
        (6, at_minute(4), None, True),
    ]


def test_delete_audit_counts_restores_and_ignores_corrected_deletes(spark, tmp_path):
    rows = [
        *(
            make_version_row(ORDERS, "back", minute, is_deleted=minute % 2)
            for minute in range(5)
        ),
        make_version_row(ORDERS, "hard", 2, deleted_at=at_minute(2)),
        make_version_row(ORDERS, "hard", 3, is_deleted=1),
        make_version_row(ORDERS, "mended", 0, is_deleted=1),
        make_version_row(ORDERS, "mended", 0, ingested_at=at_minute(1)),
        make_version_row(ORDERS, "soft", 7, deleted_at=at_minute(0)),
    ]
    assert collect_sorted_rows(
        JOBS["delete_audit"](spark, write_warehouse(tmp_path, orders=rows))
    ) == [
        ("orders", "back", "restored", at_minute(1), 2),
        ("orders", "hard", "physical", at_minute(2), 0),
        ("orders", "soft", "soft", at_minute(7), 0),
    ]


def test_delete_cascade_finds_nearest_deleted_ancestor(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path,
        customers=[make_version_row(CUSTOMERS, "c", deleted_at=at_minute(0))],
        sellers=[make_version_row(SELLERS, "s", is_deleted=1)],
        products=[make_version_row(PRODUCTS, "p", seller_id="s", is_deleted=1)],
        orders=[
            make_version_row(ORDERS, "o", customer_id="c", seller_id="s"),
            make_version_row(ORDERS, "x"),
        ],
        order_items=[make_version_row(ORDER_ITEMS, "i", order_id="o", product_id="p")],
        payments=[make_version_row(PAYMENTS, "m", order_id="o")],
        refunds=[make_version_row(REFUNDS, "r", payment_id="m", order_id="x")],
    )
    assert collect_sorted_rows(JOBS["delete_cascade_closure"](spark, data_dir)) == [
        ("order_items", "i", 1, "products", "p"),
        ("orders", "o", 1, "customers", "c"),
        ("payments", "m", 2, "customers", "c"),
        ("refunds", "r", 3, "customers", "c"),
    ]


def test_late_cancellation_uses_commit_time_in_overview_and_ingestion_time_in_checks(
    spark, tmp_path
):
    payment_fields = dict(payment_status="SUCCESS", amount=8, paid_at=at_minute(0))
    data_dir = write_warehouse(
        tmp_path,
        sellers=[make_version_row(SELLERS, "s", status="ACTIVE")],
        orders=[
            make_version_row(ORDERS, "o", order_status="PAID", order_total=-1),
            make_version_row(
                ORDERS,
                "o",
                MINUTES_PER_DAY,
                order_status="CANCELLED",
                ingested_at=at_minute(2 * MINUTES_PER_DAY),
            ),
        ],
        payments=[make_version_row(PAYMENTS, "p", order_id="o", **payment_fields)],
    )
    assert collect_sorted_rows(JOBS["executive_overview_by_day"](spark, data_dir)) == [
        (at_minute(0).date(), 1, 0, 1, 8, 0, 1),
        (at_minute(MINUTES_PER_DAY).date(), 1, 1, 1, 0, 0, 1),
    ]
    quality_df = JOBS["quality_history_backfill"](spark, data_dir)
    assert quality_df.count() == 10
    assert collect_sorted_rows(
        quality_df.where("status = 'FAIL'"), "checked_at", "check_name", "failed_count"
    ) == [
        (at_minute(MINUTES_PER_DAY), "orders_non_negative_total", 1),
        (at_minute(3 * MINUTES_PER_DAY), "cancelled_orders_excluded_from_revenue", 1),
    ]


def test_detects_each_type_of_image_chain_break(spark, tmp_path):
    def make_row_image(total):
        return None if total is None else {"order_id": "o", "order_total": total}

    changes = [("u", 1, 2), ("u", 2.0, 3), ("u", "3", 4), ("d", 4, None), ("u", 4, 5)]
    messages = []
    for offset, (op, before, after) in enumerate(changes):
        source = {"table": "orders", "ts_ms": to_epoch_ms(at_minute(offset))}
        envelope = dict(
            op=op,
            before=make_row_image(before),
            after=make_row_image(after),
            source=source,
        )
        messages.append(make_message(envelope, offset))
    breaks_df = JOBS["image_chain_breaks"](
        spark, write_messages(tmp_path, messages * 2)
    )
    assert collect_sorted_rows(breaks_df, "kafka_offset", "problem") == [
        (0, "no_predecessor"),
        (2, "image_mismatch"),
        (4, "after_delete"),
    ]


def test_consumer_lag_includes_offset_gaps_and_late_message_adds_no_lag(
    spark, tmp_path
):
    arrivals = [(10, 5), (14, 59), (15, 60), (12, 200)]
    data_dir = write_messages(
        tmp_path,
        [make_message(None, offset, minute=minute) for offset, minute in arrivals],
    )
    columns = ("captured_at", "current_offset", "high_watermark", "offset_lag")
    assert collect_sorted_rows(
        JOBS["consumer_lag_snapshots"](spark, data_dir), *columns
    ) == [
        (at_minute(60), 10, 15, 5),
        (at_minute(120), 15, 16, 1),
        (at_minute(240), 16, 16, 0),
    ]


def test_only_non_deleted_rows_predating_snapshot_are_reported_absent(spark, tmp_path):
    sellers = [
        *(make_version_row(SELLERS, key) for key in ("read", "changed", "lost")),
        make_version_row(SELLERS, "deleted", is_deleted=1),
        make_version_row(SELLERS, "newer", 20),
    ]
    write_warehouse(tmp_path, sellers=sellers)
    messages = [
        make_change_message(SELLERS, "r", "read", 0, 10),
        make_change_message(SELLERS, "u", "changed", 1, 11),
    ]
    absent_df = JOBS["rows_absent_from_snapshot"](
        spark, write_messages(tmp_path, messages)
    )
    columns = ("primary_key", "last_changed_at", "snapshot_at")
    assert collect_sorted_rows(absent_df, *columns) == [
        ("lost", at_minute(0), at_minute(10))
    ]


def test_republished_change_requires_new_offset_and_same_row_image(spark, tmp_path):
    messages = [
        make_change_message(ORDERS, "u", "again", 0, order_status="PAID"),
        make_change_message(ORDERS, "u", "again", 1, order_status="PAID")
        | {"arrived_at": at_minute(7)},
        *[make_change_message(ORDERS, "u", "redelivered", 2)] * 2,
        make_change_message(ORDERS, "u", "quick", 3, order_status="PAID"),
        make_change_message(ORDERS, "u", "quick", 4, order_status="PACKED"),
    ]
    assert collect_sorted_rows(
        JOBS["republished_changes"](spark, write_messages(tmp_path, messages))
    ) == [
        (
            "orders",
            "again",
            "u",
            to_epoch_ms(at_minute(0)),
            2,
            at_minute(0),
            at_minute(7),
        )
    ]


def test_reports_only_keys_spanning_partitions_of_same_topic(spark, tmp_path):
    key_assignments = [
        *(("orders", "roaming", partition) for partition in (0, 0, 0, 1, 2)),
        *(("orders", None, partition) for partition in (0, 1)),
        ("orders", "settled", 0),
        ("payments", "settled", 1),
    ]
    messages = [
        make_message(None, offset, topic)
        | {"message_key": key, "kafka_partition": partition}
        for offset, (topic, key, partition) in enumerate(key_assignments)
    ]
    cross_partition_keys_df = JOBS["keys_across_partitions"](
        spark, write_messages(tmp_path, messages)
    )
    assert collect_sorted_rows(cross_partition_keys_df) == [
        ("shop.public.orders", "roaming", 3, 5, 2)
    ]
