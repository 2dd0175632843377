"""Relationship checks: orphaned foreign keys, cascading delete impact and linked accounts."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.components import find_connected_components
from rowtide.operators.frames import union_by_name
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import newest, oldest
from rowtide.schema import CUSTOMERS, ROW_ORDER, TABLES, SourceTable
from rowtide.sources.warehouse import ROW_KEY_ID_FIRST, ROW_KEY, Warehouse

_PARENT_TABLES = [
    table for table in TABLES if any(table in child.parents for child in TABLES)
]
_PARENT_KEY = ("parent_key", "parent_table")
_PARENT_KEY_ALIASES = dict(zip(ROW_KEY_ID_FIRST, _PARENT_KEY))


def _get_current_rows(warehouse: Warehouse) -> DataFrame:
    """Return the current rows of all tables with their foreign keys. Child and parent rows share
    this plan, so Spark only shuffles it once."""

    def get_select_exprs(table: SourceTable) -> list[str]:
        flags = [f"{table.gone} AS gone", f"{table in _PARENT_TABLES} AS is_parent"]
        return [
            *ROW_ORDER,
            "is_deleted",
            *flags,
            *(parent.key for parent in table.parents),
        ]

    return newest(
        warehouse.stacked(TABLES, get_select_exprs), ROW_KEY_ID_FIRST, ROW_ORDER
    )


def _explode_foreign_keys(current_df: DataFrame) -> DataFrame:
    """Unpivot each row into one row per non-null foreign key."""
    stack_args = ", ".join(
        f"'{table.name}', '{table.key}', {table.key}" for table in _PARENT_TABLES
    )
    return current_df.selectExpr(
        *ROW_KEY,
        f"stack({len(_PARENT_TABLES)}, {stack_args}) AS (parent_table, column_name, parent_key)",
    ).where("parent_key IS NOT NULL")


def _select_parent_rows(current_df: DataFrame, *expressions: str) -> DataFrame:
    """Select the join key and `expressions` from rows that belong to parent tables."""
    parents_df = current_df.where("is_parent").withColumnsRenamed(_PARENT_KEY_ALIASES)
    return parents_df.selectExpr(*_PARENT_KEY, *expressions)


def find_orphans(warehouse: Warehouse) -> DataFrame:
    """Return the foreign keys of live rows whose parent is missing or hard-deleted."""
    current_df = _get_current_rows(warehouse)
    parents_df = _select_parent_rows(current_df, "is_deleted != 0 AS parent_deleted")
    return (
        lookup_join(
            _explode_foreign_keys(current_df.where("is_deleted = 0")),
            parents_df,
            *_PARENT_KEY,
        )
        .where("parent_deleted IS NOT FALSE")
        .selectExpr(
            *ROW_KEY,
            "column_name",
            "parent_key",
            "if(parent_deleted, 'deleted', 'missing') AS problem",
        )
    )


def compute_delete_closure(warehouse: Warehouse) -> DataFrame:
    """Return non-deleted descendants of deleted rows, with their nearest deleted root and depth.

    The foreign key graph is acyclic, so traversing to its maximum depth finds every descendant.
    """
    current_df = _get_current_rows(warehouse)
    edges_df = _explode_foreign_keys(current_df.where("NOT gone")).drop("column_name")
    frontier_df = _select_parent_rows(
        current_df.where("gone"), "parent_table AS root_table", "parent_key AS root_key"
    )
    order_by = ("depth", "root_table", "root_key")
    level_dfs = []
    for depth in range(1, max(map(_get_max_dependency_depth, TABLES)) + 1):
        children_df = lookup_join(
            edges_df, frontier_df, *_PARENT_KEY, how="inner"
        ).selectExpr(*ROW_KEY, f"{depth} AS depth", "root_table", "root_key")
        level_dfs.append(oldest(children_df, ROW_KEY_ID_FIRST, order_by))
        frontier_df = (
            level_dfs[-1].drop("depth").withColumnsRenamed(_PARENT_KEY_ALIASES)
        )
    return oldest(union_by_name(level_dfs), ROW_KEY_ID_FIRST, order_by)


def _get_max_dependency_depth(table: SourceTable) -> int:
    return max(
        (1 + _get_max_dependency_depth(parent) for parent in table.parents), default=0
    )


def find_linked_accounts(warehouse: Warehouse) -> DataFrame:
    """Assign each customer to a group of accounts linked transitively by current or past emails."""
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    versions_df = warehouse.versions(CUSTOMERS)
    emails_df = (
        versions_df.where(normalized_email != "")
        .select("customer_id", normalized_email.alias("address"))
        .distinct()
    )
    # Link each customer to the lowest customer ID with the same email to avoid generating all pairs.
    shared_emails_df = (
        emails_df.groupBy("address")
        .agg(F.min("customer_id").alias("first_user"), F.count("*").alias("users"))
        .where("users > 1")
    )
    edges_df = lookup_join(emails_df, shared_emails_df, "address", how="inner").select(
        "customer_id", "first_user"
    )
    components_df = find_connected_components(edges_df).toDF("customer_id", "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups_df = (
        versions_df.select("customer_id")
        .distinct()
        .join(components_df, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(group_id, customer_id) AS group_id")
    )
    return lookup_join(customer_groups_df, group_sizes_df, "group_id").fillna(
        1, "group_size"
    )
