"""Boundary condition tests with hand-computed expected results."""

from rowtide.history import jobs as history
from rowtide.monitoring import jobs as monitoring
from rowtide.schema import ORDER_ITEMS, ORDERS, PRODUCTS, STOCK_MOVEMENTS
from tests.support import (
    at_minute,
    write_messages,
    make_message,
    make_version_row,
    collect_sorted_rows,
    write_warehouse,
)


def test_finds_offset_gaps_within_and_across_blocks(cluster_like, tmp_path):
    missing_offsets = {5, 1023, 1024, *range(3000, 6000)}
    offsets = [
        offset for offset in range(-3, 7000) if offset not in missing_offsets
    ] + [2**40] * 3000
    data_dir = write_messages(
        tmp_path, (make_message(None, offset) for offset in offsets)
    )
    gaps_df = monitoring.offset_gaps(cluster_like, data_dir)
    assert sorted(collect_sorted_rows(gaps_df, "first_missing", "last_missing")) == [
        (5, 5),
        (1023, 1024),
        (3000, 5999),
        (7000, 2**40 - 1),
    ]


def test_hourly_refresh_treats_state_start_as_inclusive_and_end_as_exclusive(
    spark, tmp_path
):
    start_minutes = {"ends on the hour": 10, "begins on the hour": 60, "never ends": 61}
    orders = [
        make_version_row(ORDERS, "o", minute, order_status=status)
        for status, minute in start_minutes.items()
    ]
    blind_spots_df = history.hourly_batch_blind_spots(
        spark, write_warehouse(tmp_path, orders=orders)
    )
    assert collect_sorted_rows(blind_spots_df.where("missed_count = 1"), "status") == [
        ("ends on the hour",)
    ]


def test_price_is_effective_from_its_commit_timestamp(cluster_like, tmp_path):
    product_versions = [
        make_version_row(PRODUCTS, "p", 10, price=5),
        make_version_row(PRODUCTS, "p", 20, price=7),
        make_version_row(PRODUCTS, "p", 30, price=7, is_deleted=1),
    ]
    expected = {
        None: None,
        at_minute(9): None,
        at_minute(10): 5,
        at_minute(19.999): 5,
        at_minute(20): 7,
        at_minute(30): None,
    }
    order_items = [
        make_version_row(ORDER_ITEMS, str(sold_at), product_id="p", created_at=sold_at)
        for sold_at in expected
    ]
    data_dir = write_warehouse(
        tmp_path, products=product_versions, order_items=order_items
    )
    priced_df = history.order_lines_price_at_sale(cluster_like, data_dir)
    actual = dict(collect_sorted_rows(priced_df, "order_item_id", "list_price"))
    assert actual == {str(sold_at): price for sold_at, price in expected.items()}


def test_floored_balance_does_not_carry_oversold_units_forward(cluster_like, tmp_path):
    deltas = {
        at_minute(0): 3,
        at_minute(1): -5,
        at_minute(2): 4,
        at_minute(3): -4,
        None: -1,
    }
    movements = [
        make_version_row(
            STOCK_MOVEMENTS, str(n), quantity_delta=delta, created_at=created_at
        )
        for n, (created_at, delta) in enumerate(deltas.items())
    ]
    data_dir = write_warehouse(tmp_path, stock_movements=movements)
    balances_df = history.stock_running_balance(cluster_like, data_dir)
    columns = ("movement_id", "ledger_balance", "floored_balance", "oversold_units")
    assert collect_sorted_rows(balances_df, *columns) == [
        ("0", 3, 3, 0),
        ("1", -2, 0, 2),
        ("2", 2, 4, 0),
        ("3", -2, 0, 0),
        ("4", -3, 0, 1),
    ]
