"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, the edge count never grows, and a
node's neighbours are aggregated to their minimum rather than collected.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import lookup_join
from rowtide.session import use_adaptive_broadcasts_only
from rowtide.sinks.scratch import materialized, staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must have two columns of non-null node IDs.
    """
    distinct_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    # Stage each step as a table so its size is known. A checkpoint would propagate its size
    # estimate, which every join squares, until that number alone exhausts the planner's memory.
    with use_adaptive_broadcasts_only(edges.sparkSession), ExitStack() as staged_tables:
        current_edges = staged_tables.enter_context(staged(distinct_edges))
        while not _is_star_forest(current_edges):
            with staged_tables.pop_all(), staged(
                _large_star(current_edges)
            ) as large_star_edges:
                current_edges = staged_tables.enter_context(
                    staged(_small_star(large_star_edges))
                )
        return materialized(current_edges.toDF("node", "root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least_neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.selectExpr("high", "coalesce(least_neighbour, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges), "high")
    new_edges = joined.selectExpr(
        "if(low = least_neighbour, high, low) AS high", "least_neighbour AS low"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, has_lesser)")
        .groupBy("node")
        .agg(F.expr("bool_or(has_lesser) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
