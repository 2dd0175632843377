"""Near-duplicate document detection by Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first. A chosen-path forest groups the rest
into candidate clusters, and every match within a cluster is verified on the full sets. A cluster
too large for one task is split into blocks, and its most central document, the pivot, is replicated
to each. Documents connected to the pivot are resolved; only the unmatched ones are compared with
other blocks. The cost of a large group of near duplicates is therefore linear in its size, and
document pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import shingles
from rowtide.llm.arrays import label_connected_components, runs
from rowtide.llm.chosen_path import ChosenPathForest
from rowtide.llm.components import find_component_roots
from rowtide.llm.corpus import Corpus
from rowtide.llm.tasks import Stage, prepare_workers, chunk_texts, workspace
from rowtide.operators.joins import lookup_join
from rowtide.session import use_adaptive_broadcasts_only
from rowtide.sinks.scratch import materialized

_SHINGLES_PER_BLOCK = 2**19


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9999,
    leaf_size: int = 128,
    block_size: int = 512,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least `similarity`.

    `recall` is the minimum probability of finding a pair exactly at the threshold; pairs below the
    threshold never match. `leaf_size` is the size at which a tree stops branching, and `block_size`
    is the target number of full sets that a task compares at once. Neither drops any documents.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    group) and `kept`.

    A-Z are lowercased, and words are split on ASCII whitespace. A text with too few words becomes
    a single shingle; null texts and texts with no words never match. Long texts are not truncated.
    Rows with a null id are dropped, duplicate ids keep the row with the maximum text, and other
    columns are ignored. Empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    spark = documents.sparkSession
    prepare_workers(spark)
    forest = ChosenPathForest.for_recall(similarity, recall, leaf_size)
    matcher = _JaccardMatcher(
        shingle_words, Fraction(similarity).limit_denominator(10**6)
    )
    corpus = Corpus.of_texts(documents)
    with workspace(spark) as stage, use_adaptive_broadcasts_only(spark):
        sketches_df = stage(matcher.sketches(corpus.spread()))
        sets_df = stage(
            sketches_df.where("n_shingles > 0")
            .groupBy("set_digest")
            .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
            .select("set_digest", "first.*")
        )
        nodes_df = forest.grow(sets_df, stage)
        roots_df = find_component_roots(
            forest.candidate_links(nodes_df, sets_df), stage
        )
        candidates_df = stage(
            _with_block_metadata(
                stage(_build_candidate_clusters(roots_df, nodes_df, sets_df)),
                corpus.rows,
                block_size,
            )
        )
        groups_df = _verify_candidate_groups(candidates_df, matcher, block_size, stage)
        set_components_df = sets_df.join(groups_df, "doc_id", "left").select(
            "set_digest", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        return materialized(
            lookup_join(
                sketches_df.drop("signature"), set_components_df, "set_digest"
            ).select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
            )
        ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


@dataclass(frozen=True)
class _JaccardMatcher:
    shingle_words: int
    threshold: Fraction

    def sketches(self, texts_df: DataFrame) -> DataFrame:
        schema = "doc_id long, n_shingles long, set_digest binary, signature binary"
        return texts_df.mapInArrow(self._sketch, schema)

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in chunk_texts(batch["text"]):
                shingle_sets = shingles.build_shingle_sets(texts, self.shingle_words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_shingles": [
                            len(shingle_set) for shingle_set in shingle_sets
                        ],
                        "set_digest": [
                            xxhash.xxh3_128_digest(shingle_set)
                            for shingle_set in shingle_sets
                        ],
                        "signature": [
                            signature.tobytes()
                            for signature in shingles.compute_minhash_signatures(
                                shingle_sets
                            )
                        ],
                    }
                )

    def first_linked(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Return, for each text, the lowest index in its component of the similarity graph."""
        shingle_sets = shingles.build_shingle_sets(
            texts.to_pylist(), self.shingle_words
        )
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        intersection_sizes = shingles.compute_intersection_sizes(shingle_sets)
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        is_similar = (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        return label_connected_components(len(shingle_sets), *np.nonzero(is_similar))


def _build_candidate_clusters(
    roots_df: DataFrame, nodes_df: DataFrame, sets_df: DataFrame
) -> DataFrame:
    """Return each candidate's `cluster`, `n_shingles` and `company` (sum of its tree node sizes)."""
    centrality_df = nodes_df.groupBy("doc_id").agg(F.sum("members").alias("company"))
    return (
        roots_df.selectExpr("explode(array(node, root)) AS doc_id", "root AS cluster")
        .groupBy("doc_id")
        .agg(F.min("cluster").alias("cluster"))
        .join(centrality_df, "doc_id")
        .join(sets_df.select("doc_id", "n_shingles"), "doc_id")
    )


def _required_block_count(block_size: int) -> Column:
    return F.ceil(
        F.greatest(F.count("*") / block_size, F.sum("n_shingles") / _SHINGLES_PER_BLOCK)
    )


def _assign_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _explode_block_ids(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _with_block_metadata(
    clusters_df: DataFrame, texts_df: DataFrame, block_size: int
) -> DataFrame:
    """Join each candidate to its text and its cluster's `pivot` and block count (`blocks`)."""
    metadata_df = clusters_df.groupBy("cluster").agg(
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot"),
        _required_block_count(block_size).alias("blocks"),
    )
    return lookup_join(clusters_df.drop("company"), metadata_df, "cluster").join(
        texts_df, "doc_id"
    )


def _verify_candidate_groups(
    candidates_df: DataFrame, matcher: _JaccardMatcher, block_size: int, stage: Stage
) -> DataFrame:
    """Verify candidates on their full shingle sets and return their `doc_id` and `component_id`."""
    labels_df = stage(_label_blocks(candidates_df, matcher))
    unmatched_df = labels_df.where("is_stray")
    if not unmatched_df.isEmpty():
        block_counts_df = unmatched_df.groupBy("cluster").agg(
            _required_block_count(block_size).alias("stray_blocks")
        )
        unresolved_df = candidates_df.where("blocks > 1").select(
            "doc_id", "blocks", "text"
        )
        unresolved_df = lookup_join(
            labels_df, block_counts_df, "cluster", how="inner"
        ).join(unresolved_df, "doc_id")
        roots_df = find_component_roots(
            _link_unmatched(unresolved_df, matcher), stage
        ).toDF("label", "root")
        labels_df = lookup_join(labels_df, roots_df, "label").withColumn(
            "label", F.coalesce("root", "label")
        )
    component_ids_df = labels_df.groupBy("label").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(labels_df, component_ids_df, "label").select(
        "doc_id", "component_id"
    )


def _label_blocks(candidates_df: DataFrame, matcher: _JaccardMatcher) -> DataFrame:
    """Label each connected component within a block with one of its ids, preferring the pivot's."""

    def label_block(block: pa.Table) -> pa.Table:
        doc_ids = block["doc_id"].to_numpy()
        pivot = block["pivot"][0].as_py()
        root_indices = matcher.first_linked(block["text"])
        in_pivot_component = root_indices == root_indices[doc_ids == pivot]
        labels = np.where(in_pivot_component, pivot, doc_ids[root_indices])
        return block.drop_columns("text").append_column("label", pa.array(labels))

    is_pivot = F.col("doc_id") == F.col("pivot")
    pivot_blocks = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1))
    blocked_df = candidates_df.withColumn(
        "block", F.explode(pivot_blocks.otherwise(F.array(_assign_block_id("blocks"))))
    )
    schema = blocked_df.drop("text").withColumn("label", F.col("doc_id")).schema
    return (
        blocked_df.groupBy("cluster", "block")
        .applyInArrow(label_block, schema)
        .where(~is_pivot | (F.col("block") == 0))
        .withColumn("is_stray", F.expr("blocks > 1 AND label != pivot"))
        .select("doc_id", "cluster", "n_shingles", "label", "is_stray")
    )


def _link_unmatched(candidates_df: DataFrame, matcher: _JaccardMatcher) -> DataFrame:
    """Compare each block of unmatched documents with every block in its cluster.

    Returns edges between labels.
    """

    def find_label_edges(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("label")
        labels = block_pair["label"].to_numpy()
        root_labels = labels[matcher.first_linked(block_pair["text"])]
        run_starts, _ = runs(labels, root_labels)
        return pa.table({"label": labels[run_starts], "other": root_labels[run_starts]})

    def assign_block_pairs(
        df: DataFrame, block: Column, unmatched_block: Column
    ) -> DataFrame:
        block_cols = block.alias("block"), unmatched_block.alias("stray_block")
        return df.select("cluster", *block_cols, "label", "text")

    return (
        assign_block_pairs(
            candidates_df,
            _assign_block_id("blocks"),
            _explode_block_ids("stray_blocks"),
        )
        .union(
            assign_block_pairs(
                candidates_df.where("is_stray"),
                _explode_block_ids("blocks"),
                _assign_block_id("stray_blocks"),
            )
        )
        .groupBy("cluster", "block", "stray_block")
        .applyInArrow(find_label_edges, "label long, other long")
    )
