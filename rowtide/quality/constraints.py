"""Validate the source database's constraints in the warehouse, which does not enforce them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.totals import sum_counts
from rowtide.operators.frames import create_literal_df, union_by_name
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import newest
from rowtide.schema import (
    CUSTOMERS,
    INVENTORY,
    PRODUCTS,
    ROW_ORDER,
    TABLES,
    TEXT,
    SourceTable,
)
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, Warehouse

# The values that the source allows in each enumerated column.
ALLOWED_VALUES = {
    ("customers", "status"): ("ACTIVE", "INACTIVE"),
    ("sellers", "status"): ("ACTIVE", "SUSPENDED", "INACTIVE"),
    ("products", "status"): ("ACTIVE", "INACTIVE", "OUT_OF_STOCK"),
    ("orders", "order_status"): (
        "CREATED",
        "PAID",
        "PACKED",
        "SHIPPED",
        "DELIVERED",
        "CANCELLED",
    ),
    ("stock_movements", "movement_type"): (
        "SALE",
        "RESTOCK",
        "ADJUSTMENT",
        "CANCELLATION",
        "REFUND",
    ),
    ("payments", "payment_status"): ("PENDING", "SUCCESS", "FAILED", "REFUNDED"),
    ("payments", "payment_method"): ("CARD", "BANK_TRANSFER", "WALLET", "COD"),
    ("shipments", "shipment_status"): ("PENDING", "SHIPPED", "DELIVERED", "RETURNED"),
    ("refunds", "refund_status"): ("REQUESTED", "APPROVED", "REJECTED", "COMPLETED"),
}

# Maps each remaining rule to its SQL predicate template and the columns it covers in any table.
_COLUMN_RULES = {
    "non_negative": (
        "{} >= 0",
        (
            "price",
            "quantity_on_hand",
            "reserved_quantity",
            "low_stock_threshold",
            "order_total",
            "unit_price",
            "line_total",
            "amount",
            "refund_amount",
        ),
    ),
    "positive": ("{} > 0", ("quantity",)),
    "non_zero": ("{} != 0", ("quantity_delta",)),
    "three_characters": ("length({}) = 3", ("currency",)),
    "not_null": ("{} IS NOT NULL", ("created_at", "updated_at")),
}

UNIQUE_KEYS = {
    "customer_email": (CUSTOMERS, ("email",)),
    "seller_sku": (PRODUCTS, ("seller_id", "sku")),
    "inventory_product": (INVENTORY, ("product_id",)),
}


@dataclass(frozen=True)
class DomainRule:
    column: str
    name: str
    holds: str


def get_domain_rules(table: SourceTable) -> list[DomainRule]:
    rules = [
        DomainRule(column, "allowed_values", f"{column} IN {allowed}")
        for (table_name, column), allowed in ALLOWED_VALUES.items()
        if table_name == table.name
    ]
    for name, (condition, columns) in _COLUMN_RULES.items():
        rules += [
            DomainRule(c, name, condition.format(c))
            for c in columns
            if c in table.columns
        ]
    return rules


def count_domain_violations(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Count the checked and failing live rows per domain rule. Nulls fail every rule."""

    # Encode violations as a bitmask to shuffle one bit per rule instead of the column values.
    def build_bitmask_projection(table: SourceTable) -> list[str]:
        bits = [
            f"if({rule.holds}, 0, {1 << n})"
            for n, rule in enumerate(get_domain_rules(table))
        ]
        return [*ROW_ORDER, "is_deleted", f"{' + '.join(bits)} AS broken_bits"]

    bitmask_counts = (
        newest(
            warehouse.stacked(TABLES, build_bitmask_projection),
            ROW_KEY_ID_FIRST,
            ROW_ORDER,
        )
        .where("is_deleted = 0")
        .groupBy("source_table", "broken_bits")
        .count()
    )
    rules = create_literal_df(
        spark,
        (
            (table.name, rule.column, rule.name, 1 << n)
            for table in TABLES
            for n, rule in enumerate(get_domain_rules(table))
        ),
        {"source_table": TEXT, "column_name": TEXT, "rule_name": TEXT, "bit": "int"},
    )
    return (
        rules.join(bitmask_counts, "source_table", "left")
        .groupBy("source_table", "column_name", "rule_name")
        .agg(
            sum_counts("count").alias("checked_count"),
            sum_counts("if(broken_bits & bit != 0, count, 0)").alias("failed_count"),
        )
        .withColumn("status", F.expr("if(failed_count = 0, 'PASS', 'FAIL')"))
    )


def find_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Return live rows that violate a unique key, with each group's size and lowest primary key."""
    key_values = union_by_name(
        warehouse.live(table, *columns).selectExpr(
            f"'{name}' AS rule_name",
            f"{table.key} AS primary_key",
            f"array({', '.join(columns)}) AS claimed",
        )
        for name, (table, columns) in UNIQUE_KEYS.items()
    )
    duplicates = (
        key_values.groupBy("rule_name", "claimed")
        .agg(F.count("*").alias("group_size"), F.min("primary_key").alias("first_key"))
        .where("group_size > 1 AND forall(claimed, part -> part IS NOT NULL)")
    )
    return lookup_join(
        key_values, duplicates, "rule_name", "claimed", how="inner"
    ).drop("claimed")
