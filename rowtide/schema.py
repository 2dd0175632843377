"""Schemas, primary keys and foreign keys of the ten CDC source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
INTEGER = "int"
LONG = "bigint"
MONEY = "decimal(12,2)"
TIME = "timestamp"

# A message's Kafka position. Rows that match on all three columns are duplicate deliveries.
POSITION_COLUMNS = {
    "kafka_topic": TEXT,
    "kafka_partition": INTEGER,
    "kafka_offset": LONG,
}
POSITION_KEY = tuple(POSITION_COLUMNS)

# Sort columns that define a total order over the changes to a key.
CHANGE_ORDER = ("version", "kafka_offset", "kafka_partition", "kafka_topic")

# Sort order for a key's stored rows. Rows loaded without a Kafka position have nulls there, so
# the latest `ingested_at` breaks their ties, and a row with a position wins at the same version.
ROW_ORDER = (*CHANGE_ORDER, "ingested_at")

VERSION_COLUMNS = {"is_deleted": INTEGER, "version": LONG, "ingested_at": TIME}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A table in the source database. The first column is its primary key."""

    name: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def soft_deletes(self) -> bool:
        return "deleted_at" in self.columns

    @property
    def gone(self) -> str:
        """SQL predicate matching hard-deleted or soft-deleted rows."""
        soft_delete_clause = " OR deleted_at IS NOT NULL" if self.soft_deletes else ""
        return f"(is_deleted != 0{soft_delete_clause})"

    @property
    def stored_columns(self) -> dict[str, str]:
        """Version table schema: the source columns plus version and Kafka position metadata."""
        return {**self.columns, **VERSION_COLUMNS, **POSITION_COLUMNS}

    @property
    def parents(self) -> list[SourceTable]:
        """Referenced tables. A column named after another table's primary key is a foreign key."""
        return [
            other for other in TABLES if other is not self and other.key in self.columns
        ]

    def columns_of_type(self, data_type: str) -> list[str]:
        return [
            name
            for name, column_type in self.columns.items()
            if column_type == data_type
        ]


# CDC source tables, with columns in the same order as in the source database.
CUSTOMERS = SourceTable(
    "customers",
    {
        "customer_id": TEXT,
        "email": TEXT,
        "full_name": TEXT,
        "status": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
        "deleted_at": TIME,
    },
)
SELLERS = SourceTable(
    "sellers",
    {
        "seller_id": TEXT,
        "seller_name": TEXT,
        "status": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
        "deleted_at": TIME,
    },
)
PRODUCTS = SourceTable(
    "products",
    {
        "product_id": TEXT,
        "seller_id": TEXT,
        "sku": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "price": MONEY,
        "status": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
        "deleted_at": TIME,
    },
)
INVENTORY = SourceTable(
    "inventory",
    {
        "inventory_id": TEXT,
        "product_id": TEXT,
        "quantity_on_hand": INTEGER,
        "reserved_quantity": INTEGER,
        "low_stock_threshold": INTEGER,
        "updated_at": TIME,
    },
)
ORDERS = SourceTable(
    "orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "seller_id": TEXT,
        "order_status": TEXT,
        "order_total": MONEY,
        "currency": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
        "cancelled_at": TIME,
        "deleted_at": TIME,
    },
)
ORDER_ITEMS = SourceTable(
    "order_items",
    {
        "order_item_id": TEXT,
        "order_id": TEXT,
        "product_id": TEXT,
        "quantity": INTEGER,
        "unit_price": MONEY,
        "line_total": MONEY,
        "created_at": TIME,
    },
)
STOCK_MOVEMENTS = SourceTable(
    "stock_movements",
    {
        "movement_id": TEXT,
        "product_id": TEXT,
        "movement_type": TEXT,
        "quantity_delta": INTEGER,
        "reason": TEXT,
        "order_id": TEXT,
        "created_at": TIME,
    },
)
PAYMENTS = SourceTable(
    "payments",
    {
        "payment_id": TEXT,
        "order_id": TEXT,
        "payment_status": TEXT,
        "payment_method": TEXT,
        "amount": MONEY,
        "paid_at": TIME,
        "failed_at": TIME,
        "created_at": TIME,
        "updated_at": TIME,
    },
)
SHIPMENTS = SourceTable(
    "shipments",
    {
        "shipment_id": TEXT,
        "order_id": TEXT,
        "shipment_status": TEXT,
        "carrier": TEXT,
        "tracking_number": TEXT,
        "shipped_at": TIME,
        "delivered_at": TIME,
        "updated_at": TIME,
    },
)
REFUNDS = SourceTable(
    "refunds",
    {
        "refund_id": TEXT,
        "payment_id": TEXT,
        "order_id": TEXT,
        "refund_status": TEXT,
        "refund_amount": MONEY,
        "reason": TEXT,
        "refunded_at": TIME,
        "created_at": TIME,
        "updated_at": TIME,
    },
)

TABLES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    INVENTORY,
    ORDERS,
    ORDER_ITEMS,
    STOCK_MOVEMENTS,
    PAYMENTS,
    SHIPMENTS,
    REFUNDS,
)

# A column name has the same type in every table that uses it.
COLUMN_TYPES = {
    name: data_type for table in TABLES for name, data_type in table.columns.items()
}


def get_source_table(name: str) -> SourceTable:
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(f"There is no source table {name!r}.")
