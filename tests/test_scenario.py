"""Test a small marketplace snapshot and five business events against hand-calculated results."""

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
    SHIPMENTS,
    STOCK_MOVEMENTS,
)
from rowtide.sinks.logs import RAW_CHANGE_LOG
from tests.support import (
    at_minute,
    make_change_message,
    write_messages,
    make_message,
    collect_sorted_rows,
)


def make_order_change(op, order_id, seller_id, status):
    return ORDERS, op, order_id, dict(seller_id=seller_id, order_status=status)


def make_payment_change(op, order_id, status, amount):
    paid_at = None if status == "PENDING" else at_minute(0).isoformat()
    fields = dict(
        order_id=order_id, payment_status=status, amount=amount, paid_at=paid_at
    )
    return PAYMENTS, op, f"for {order_id}", fields


def make_inventory_change(op, product_id, quantity):
    fields = dict(
        product_id=product_id, quantity_on_hand=quantity, low_stock_threshold=12
    )
    return INVENTORY, op, f"of {product_id}", fields


def make_stock_movement_change(op, movement_id, quantity_delta):
    return STOCK_MOVEMENTS, op, movement_id, dict(quantity_delta=quantity_delta)


SNAPSHOT_CHANGES = [
    *((CUSTOMERS, "r", key, {}) for key in "klmn"),
    *(
        (SELLERS, "r", key, dict(seller_name=key.upper(), status="ACTIVE"))
        for key in "abc"
    ),
    *(
        (PRODUCTS, "r", key, dict(seller_id=seller_id))
        for key, seller_id in zip("wxyz", "aabc")
    ),
    *(
        make_inventory_change("r", product_id, quantity)
        for product_id, quantity in zip("wxyz", (40, 22, 55, 14))
    ),
    make_order_change("r", "first", "a", "PAID"),
    make_order_change("r", "second", "b", "CREATED"),
    *((ORDER_ITEMS, "r", key, dict(order_id=key)) for key in ("first", "second")),
    make_stock_movement_change("r", "first", -1),
    make_stock_movement_change("r", "second", -2),
    make_payment_change("r", "first", "SUCCESS", "79.00"),
    make_payment_change("r", "second", "PENDING", "97.00"),
    (SHIPMENTS, "r", "parcel", dict(order_id="first")),
]
SALE = [
    make_order_change("c", "third", "a", "CREATED"),
    (ORDER_ITEMS, "c", "third", dict(order_id="third")),
    make_inventory_change("u", "w", 39),
    make_stock_movement_change("c", "third", -1),
    make_payment_change("c", "third", "PENDING", "79.00"),
]
SETTLEMENT_CHANGES = [
    make_payment_change("u", "second", "SUCCESS", "97.00"),
    make_order_change("u", "second", "b", "PAID"),
]
STOCK_ADJUSTMENT_CHANGES = [
    make_inventory_change("u", "y", 11),
    make_stock_movement_change("c", "recount", -44),
]
CANCELLATION_CHANGES = [
    make_order_change("u", "second", "b", "CANCELLED"),
    make_payment_change("u", "second", "REFUNDED", "97.00"),
    (
        REFUNDS,
        "c",
        "r",
        dict(order_id="second", refund_status="COMPLETED", refund_amount="97.00"),
    ),
]
DELETED_SHIPMENT_CHANGES = [
    (SHIPMENTS, op, "withdrawn", dict(order_id="third")) for op in "cd"
]


def test_marts_reflect_snapshot_and_incremental_changes(spark, tmp_path):
    events = (
        SNAPSHOT_CHANGES
        + SALE
        + SETTLEMENT_CHANGES
        + STOCK_ADJUSTMENT_CHANGES
        + CANCELLATION_CHANGES
        + DELETED_SHIPMENT_CHANGES
    )
    messages = [
        make_change_message(table, op, key, n, n, **row)
        for n, (table, op, key, row) in enumerate(events)
    ]
    data_dir = write_messages(tmp_path, messages[: len(SNAPSHOT_CHANGES)])

    def collect_job_rows(job_name, *columns):
        return collect_sorted_rows(JOBS[job_name](spark, data_dir), *columns)

    JOBS["ingest_change_stream"](spark, data_dir, data_dir)
    assert collect_job_rows("mart_executive_overview") == [(2, 0, 1, 79, 0, 3)]

    tombstone = make_message(None, len(messages), SHIPMENTS.name, len(messages))
    write_messages(tmp_path, [*messages[len(SNAPSHOT_CHANGES) :], tombstone])
    JOBS["ingest_change_stream"](spark, data_dir, data_dir)
    op_counts_df = RAW_CHANGE_LOG.read(spark, data_dir).groupBy("op").count()
    assert dict(collect_sorted_rows(op_counts_df)) == {"r": 24, "c": 7, "u": 6, "d": 1}
    assert collect_job_rows("mart_executive_overview") == [(3, 1, 1, 79, 97, 3)]
    assert collect_job_rows(
        "mart_payment_monitoring", "payment_status", "payment_amount"
    ) == [
        ("PENDING", 79),
        ("REFUNDED", 97),
        ("SUCCESS", 79),
    ]
    sellers_with_orders = [("a", "A", 2, 0, 79, 0, 79), ("b", "B", 0, 1, 0, 97, -97)]
    assert collect_job_rows("mart_seller_performance") == [
        *sellers_with_orders,
        ("c", "C", 1, 0, 0, 0, 0),
    ]
    assert collect_job_rows("mart_seller_performance_corrected") == [
        *sellers_with_orders,
        ("c", "C", 0, 0, 0, 0, 0),
    ]
    stock_levels = collect_job_rows(
        "mart_realtime_inventory", "quantity_on_hand", "is_low_stock"
    )
    assert stock_levels == [(11, True), (14, False), (22, False), (39, False)]
    assert (
        sum(
            delta
            for (delta,) in collect_job_rows(
                "fact_inventory_movements", "quantity_delta"
            )
        )
        == -48
    )
    shipments = collect_job_rows("current_shipments", "shipment_id", "is_deleted")
    assert shipments == [("parcel", 0), ("withdrawn", 1)]
    assert collect_job_rows("quality_check_run", "status") == [("PASS",)] * 5
