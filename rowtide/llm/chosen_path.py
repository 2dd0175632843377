"""Generate candidates for a set similarity join using a forest of Chosen Path trees.

Each tree node samples random positions of the MinHash signature and partitions its sets into one
child per combination of tokens at those positions. Small nodes are compared exhaustively. Large
nodes are split again along several branches, so a similar pair is likely to share a path. See
Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import label_connected_components, concat_ranges
from rowtide.llm.shingles import SIGNATURE_TOKENS, TOKEN_DTYPE
from rowtide.llm.tasks import Stage, chunk_by_size
from rowtide.operators.frames import union_by_name
from rowtide.operators.joins import lookup_join

_TOKENS_PER_STEP = 3
_BRANCHES_BY_LEVEL = (1, 2, 2)
_MAX_TREES = 1000
_PAIR_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class ChosenPathForest:
    similarity: float
    trees: int
    least_agreement: int
    leaf_size: int

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, leaf_size: int
    ) -> ChosenPathForest:
        """Return the smallest forest that reaches `recall` for pairs at exactly `similarity`.

        Assumes the worst case, where a pair must share a path down to the last level. The false
        negative budget is split equally between the trees and signature comparison in the leaves.
        """
        num_tokens = SIGNATURE_TOKENS
        miss_budget = (1 - recall) / 2
        match_counts = np.arange(num_tokens + 1)
        binomial_coeffs = np.array(
            [float(math.comb(num_tokens, count)) for count in match_counts]
        )
        match_pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (num_tokens - match_counts)
        )
        min_matches = int(
            np.searchsorted(np.cumsum(match_pmf), miss_budget, side="right")
        )
        collision_prob = np.ones(num_tokens + 1)
        for branches in reversed(_BRANCHES_BY_LEVEL):
            collision_prob = (
                1
                - (1 - collision_prob * (match_counts / num_tokens) ** _TOKENS_PER_STEP)
                ** branches
            )
        for num_trees in range(1, _MAX_TREES + 1):
            if match_pmf @ (1 - collision_prob) ** num_trees <= miss_budget:
                return cls(similarity, num_trees, min_matches, leaf_size)
        raise ValueError(
            f"A recall of {recall} is out of reach at a similarity of {similarity}."
        )

    def grow(self, sets: DataFrame, stage: Stage) -> DataFrame:
        """Assign sets to terminal nodes, returning `node`, `doc_id`, `members` and `least_id`.

        `sets` must have `doc_id` and `signature`. Singleton nodes are dropped. Signatures are not
        shuffled by node, and a node's members are only counted, never collected.
        """
        roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(self.trees)))
        frontier = sets.withColumn("node", roots)
        terminal_nodes = []
        for level, branches in enumerate(_BRANCHES_BY_LEVEL, start=1):
            children = _expand_frontier(frontier, branches)
            sizes = children.groupBy("node").agg(
                F.count("*").alias("members"), F.min("doc_id").alias("least_id")
            )
            assignments = stage(
                lookup_join(children, sizes.where("members > 1"), "node", how="inner")
            )
            oversized = assignments.where(F.col("members") > self.leaf_size)
            if level == len(_BRANCHES_BY_LEVEL) or oversized.isEmpty():
                break
            dense_clusters, frontier = self._take_out_masses(oversized, sets, stage)
            terminal_nodes += [
                assignments.where(F.col("members") <= self.leaf_size),
                dense_clusters,
            ]
        return union_by_name([*terminal_nodes, assignments])

    def _take_out_masses(
        self, oversized: DataFrame, sets: DataFrame, stage: Stage
    ) -> tuple[DataFrame, DataFrame]:
        """Split each oversized node into a dense cluster around its pivot and the next frontier.

        The pivot is the set with the smallest id. Branching would not separate its near-duplicates,
        so they stop here. By the triangle inequality, any set that could match one of them is also
        fairly close to the pivot. Such sets are included in both the cluster and the frontier.
        """
        duplicate_threshold = math.ceil(self.similarity * SIGNATURE_TOKENS)
        cluster_threshold = duplicate_threshold - (
            SIGNATURE_TOKENS - self.least_agreement
        )
        pivots = sets.selectExpr("doc_id AS least_id", "signature AS first")
        scored = stage(
            oversized.join(sets, "doc_id")
            .join(pivots, "least_id")
            .select(
                *oversized.columns,
                "signature",
                _count_matching_tokens("signature", "first").alias("same"),
            )
            .withColumn(
                "signature",
                F.when(F.col("same") < duplicate_threshold, F.col("signature")),
            )
        )
        dense_clusters = scored.where(F.col("same") >= cluster_threshold).select(
            *oversized.columns
        )
        return dense_clusters, scored.where(F.col("same") < duplicate_threshold)

    def candidate_links(self, nodes: DataFrame, sets: DataFrame) -> DataFrame:
        """Return edges connecting all potentially similar sets, at most one per node member.

        Sets in a dense cluster, or in a node that is still oversized at the last level, are similar
        enough that all are treated as candidates without pairwise comparison.
        """
        is_leaf = F.col("members") <= self.leaf_size
        member = F.struct("doc_id", "n_shingles", "signature")
        leaf_edges = (
            nodes.where(is_leaf)
            .join(sets, "doc_id")
            .groupBy("node")
            .agg(F.sort_array(F.collect_list(member)).alias("leaf"))
            .mapInArrow(self._compare_leaves, "doc_id long, least_id long")
        )
        return leaf_edges.union(nodes.where(~is_leaf).select("doc_id", "least_id"))

    def _compare_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["leaf"].value_lengths().to_numpy().astype(np.int64)
            for chunk in chunk_by_size(sizes * (sizes - 1) // 2, _PAIR_BATCH_SIZE):
                yield self._compare(batch["leaf"][chunk].flatten(), sizes[chunk])

    def _compare(
        self, members: pa.StructArray, leaf_sizes: np.ndarray
    ) -> pa.RecordBatch:
        doc_ids, sizes = (
            members.field(name).to_numpy() for name in ("doc_id", "n_shingles")
        )
        tokens = np.frombuffer(
            b"".join(members.field("signature").to_pylist()), TOKEN_DTYPE
        )
        tokens = tokens.reshape(-1, SIGNATURE_TOKENS)
        rows = np.arange(len(doc_ids))
        pair_counts = np.repeat(np.cumsum(leaf_sizes), leaf_sizes) - rows - 1
        left = np.repeat(rows, pair_counts)
        right = concat_ranges(rows + 1, pair_counts)
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        is_candidate = smaller >= np.floor(self.similarity * larger)
        left = left[is_candidate]
        right = right[is_candidate]
        is_candidate = (tokens[left] == tokens[right]).sum(
            axis=1
        ) >= self.least_agreement
        roots = label_connected_components(
            len(rows), left[is_candidate], right[is_candidate]
        )
        is_non_root = roots != rows
        return pa.record_batch(
            {"doc_id": doc_ids[is_non_root], "least_id": doc_ids[roots[is_non_root]]}
        )


def _token_at(signature: str, position: Column) -> Column:
    return F.substring(
        signature, position * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize
    )


def _count_matching_tokens(left: str, right: str) -> Column:
    positions = F.sequence(F.lit(0), F.lit(SIGNATURE_TOKENS - 1))
    return F.size(
        F.filter(positions, lambda pos: _token_at(left, pos) == _token_at(right, pos))
    )


def _expand_frontier(frontier: DataFrame, branches: int) -> DataFrame:
    """Assign each set to one child node per branch. A child's id is the hash of its path."""
    positions = (
        F.pmod(F.xxhash64("node", "branch", F.lit(draw)), F.lit(SIGNATURE_TOKENS)).cast(
            "int"
        )
        for draw in range(_TOKENS_PER_STEP)
    )
    tokens = (_token_at("signature", pos) for pos in positions)
    return frontier.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(branches)))
    ).select(F.xxhash64("node", "branch", *tokens).alias("node"), "doc_id")
