"""Connected components for graphs that consist mostly of small, dense clusters."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import label_connected_components
from rowtide.llm.tasks import Stage
from rowtide.operators.components import find_connected_components


def find_component_roots(
    links: DataFrame, stage: Stage, links_per_part: int = 2**19
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    Edges are hashed evenly into partitions of bounded size, and each partition is contracted to
    star graphs in memory. Components that span partitions are merged by distributed star steps.
    """
    links = stage(links.toDF("a", "b").where("a != b").distinct())
    num_partitions = max(math.ceil(links.count() / links_per_part), 1)
    stars = stage(
        links.withColumn("part", F.pmod(F.xxhash64("a", "b"), F.lit(num_partitions)))
        .groupBy("part")
        .applyInArrow(_contract_edges, "node long, root long")
    )
    return stars if num_partitions == 1 else find_connected_components(stars)


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    roots = nodes[label_connected_components(len(nodes), *endpoints.reshape(2, -1))]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})
