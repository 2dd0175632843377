"""Find passages repeated from earlier documents as shared walks in a corpus's De Bruijn graph.

Each window of `k` words is an edge from the node of its first `k - 1` words to the node of its last
`k - 1`, so a document is a walk through the graph. An edge is repeated if it also occurs in a
document with a smaller id. It is then identified by that source document and its position there.

Edges are shuffled as 64-bit fingerprints in packed blocks. They are bucketed by minimizer, the
minimum hash of their shorter subwindows, which adjacent edges usually share. Each bucket can thus
compact short paths independently, and a join merges those paths at their endpoints. See Chikhi et
al., "Compacting de Bruijn graphs from sequencing data quickly and in low memory" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import mix64, concat_ranges, runs
from rowtide.llm.corpus import Corpus
from rowtide.llm.tasks import Stage, chunk_texts
from rowtide.llm.words import TokenizedTexts, compute_rolling_hashes

_CHUNK_BYTES = 3 * 2**20
_TEXT_BYTES_PER_BUCKET = 4 * 2**20

# A minimizer with this many edges would skew its bucket. Hot minimizers are detected from a sample
# of the documents, which affects only partitioning; every edge of every document is still compared.
_HOT_MINIMIZER_EDGES = 2**16
_SAMPLE_FRACTION = 1 / 256
_MAX_HOT_MINIMIZERS = 2**19

_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("edges", "<i4")])
_PATH_DTYPE = np.dtype(
    [*_RUN_DTYPE.descr, ("source_id", "<i8"), ("source_start", "<i4")]
)
_PATH_SCHEMA = "doc_id long, start int, edges int, source_id long, source_start int"


class _Edges(NamedTuple):
    """Edge occurrences, ordered by document and position."""

    doc_id: np.ndarray
    start: np.ndarray
    fingerprint: np.ndarray

    def take(self, indices: np.ndarray) -> _Edges:
        return _Edges(*(column[indices] for column in self))


def repeated_walks(corpus: Corpus, k: int, stage: Stage) -> DataFrame:
    """Find the maximal runs of consecutive edges that a document shares with one earlier document.

    Returns `doc_id`, `start`, `edges`, `source_id` and `source_start`, with zero-based word offsets.
    The walks cover every word of every repeated edge. Matching uses fingerprints only.
    """
    sc = corpus.rows.sparkSession.sparkContext
    num_buckets = max(corpus.bytes // _TEXT_BYTES_PER_BUCKET, 8 * sc.defaultParallelism)
    hot_minimizers = sc.broadcast(_find_hot_minimizers(corpus.rows, k))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges, minimizers in _read_edges(batches, k):
            keys = np.where(
                np.isin(minimizers, hot_minimizers.value), edges.fingerprint, minimizers
            )
            yield _partition_edges(
                edges,
                (mix64(keys) % np.uint64(num_buckets)).astype(np.int64),
                num_buckets,
            )

    paths = (
        corpus.spread()
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            assign_buckets,
            "bucket long, runs binary, fingerprints binary, paths binary",
        )
        .groupBy("bucket")
        .applyInArrow(_compact_bucket, _PATH_SCHEMA)
    )
    return stage(_merge_adjacent_paths(stage(paths)))


def _read_edges(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[tuple[_Edges, np.ndarray]]:
    """Yield the edges and their minimizers for each chunk of documents."""
    minimizer_length = k // 3 + 1
    for batch in batches:
        for rows, texts in chunk_texts(batch["text"], _CHUNK_BYTES):
            words = TokenizedTexts.of(texts)
            doc_indices, window_starts = words.windows(k)
            if not len(window_starts):
                continue
            hashes = words.hashes()
            fingerprints = compute_rolling_hashes(hashes, k)
            subwindow_hashes = compute_rolling_hashes(hashes, minimizer_length)
            minimizers = subwindow_hashes[: len(fingerprints)].copy()
            for offset in range(1, k - minimizer_length + 1):
                np.minimum(
                    minimizers,
                    subwindow_hashes[offset : offset + len(minimizers)],
                    out=minimizers,
                )
            doc_ids = batch["doc_id"][rows].to_numpy()
            edges = _Edges(
                doc_ids[doc_indices],
                window_starts - words.bounds[doc_indices],
                fingerprints[window_starts],
            )
            retained_indices = np.flatnonzero(~_find_redundant_loop_edges(edges, k))
            yield edges.take(retained_indices), minimizers[
                window_starts[retained_indices]
            ]


def _find_redundant_loop_edges(edges: _Edges, k: int) -> np.ndarray:
    """Return a mask of edges in loops (short phrases repeated back to back) that add no coverage.

    An edge's first occurrence, its last, and one every `k` words cover the same words as all of its
    occurrences in the loop.
    """
    is_redundant, is_in_loop = np.zeros((2, len(edges.start)), bool)
    for period in range(1, k // 2 + 1):
        repeats = (
            np.flatnonzero(edges.fingerprint[period:] == edges.fingerprint[:-period])
            + period
        )
        repeats = repeats[(edges.start[repeats] >= period) & ~is_in_loop[repeats]]
        interior = repeats[np.isin(repeats + period, repeats)]
        is_redundant[interior] = edges.start[interior] // period % (k // period) != 0
        is_in_loop[repeats] = True
    return is_redundant


def _find_hot_minimizers(documents: DataFrame, k: int) -> np.ndarray:
    """Find minimizers of common phrases, whose edges are bucketed by fingerprint to avoid skew."""

    def count_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, minimizers in _read_edges(batches, k):
            values, counts = np.unique(minimizers.view(np.int64), return_counts=True)
            yield pa.record_batch({"minimizer": values, "edges": counts})

    hot_minimizers = (
        documents.sample(_SAMPLE_FRACTION, seed=0)
        .mapInArrow(count_minimizers, "minimizer long, edges long")
        .groupBy("minimizer")
        .agg(F.sum("edges").alias("edges"))
        .where(F.col("edges") >= _HOT_MINIMIZER_EDGES * _SAMPLE_FRACTION)
        .orderBy(F.desc("edges"))
        .limit(_MAX_HOT_MINIMIZERS)
    )
    return np.array([row.minimizer for row in hot_minimizers.collect()], np.int64).view(
        np.uint64
    )


def _compact_edges(edges: _Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return paths repeated from an earlier document in `edges`, and the other edges' indices."""
    order = np.argsort(edges.fingerprint)
    run_starts, run_lengths = runs(edges.fingerprint[order])
    first_occurrence = np.empty_like(order)
    first_occurrence[order] = np.repeat(
        np.minimum.reduceat(order, run_starts), run_lengths
    )
    is_repeat = edges.doc_id[first_occurrence] < edges.doc_id
    repeats = edges.take(is_repeat)
    sources = edges.take(first_occurrence[is_repeat])
    offsets = np.arange(len(repeats.start))
    run_starts, run_lengths = runs(
        repeats.doc_id, repeats.start - offsets, sources.doc_id, sources.start - offsets
    )
    repeats = repeats.take(run_starts)
    sources = sources.take(run_starts)
    fields = [repeats.doc_id, repeats.start, run_lengths, sources.doc_id, sources.start]
    return np.rec.fromarrays(fields, dtype=_PATH_DTYPE), np.flatnonzero(~is_repeat)


def _partition_edges(
    edges: _Edges, bucket_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack a chunk's edges into one row per bucket, plus one row of paths found within the chunk.

    Each edge is emitted only for the first document in the chunk that contains it, so a very common
    passage is shuffled to its bucket once per chunk.
    """
    paths, indices = _compact_edges(edges)
    blocks = [(int(edges.doc_id[0]) % num_buckets, b"", b"", paths.tobytes())]
    indices = np.sort(bucket_ids[indices] << 32 | indices) & 0xFFFFFFFF
    edges = edges.take(indices)
    bucket_ids = bucket_ids[indices]
    run_starts, run_lengths = runs(
        bucket_ids, edges.doc_id, edges.start - np.arange(len(indices))
    )
    packed = np.asarray(
        np.rec.fromarrays(
            [edges.doc_id[run_starts], edges.start[run_starts], run_lengths], _RUN_DTYPE
        )
    )
    bounds = np.append(run_starts, len(indices))
    for first_run, num_runs in zip(*runs(bucket_ids[run_starts])):
        fingerprints = edges.fingerprint[
            bounds[first_run] : bounds[first_run + num_runs]
        ]
        bucket_runs = packed[first_run : first_run + num_runs]
        blocks.append(
            (
                int(bucket_ids[run_starts[first_run]]),
                bucket_runs.tobytes(),
                fingerprints.tobytes(),
                b"",
            )
        )
    return pa.record_batch(
        list(zip(*blocks)), ["bucket", "runs", "fingerprints", "paths"]
    )


def _compact_bucket(blocks: pa.Table) -> pa.Table:
    def unpack(name: str, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)

    packed = unpack("runs", _RUN_DTYPE)
    offsets = np.cumsum(packed["edges"]) - packed["edges"]
    order = np.lexsort((packed["start"], packed["doc_id"]))
    doc_ids, starts, lengths = (packed[name][order] for name in _RUN_DTYPE.names)
    fingerprints = unpack("fingerprints", np.uint64)[
        concat_ranges(offsets[order], lengths)
    ]
    bucket_paths, _ = _compact_edges(
        _Edges(
            np.repeat(doc_ids, lengths), concat_ranges(starts, lengths), fingerprints
        )
    )
    chunk_paths = unpack("paths", _PATH_DTYPE)
    return pa.table(
        {
            name: np.concatenate([bucket_paths[name], chunk_paths[name]])
            for name in _PATH_DTYPE.names
        }
    )


def _merge_adjacent_paths(paths: DataFrame) -> DataFrame:
    """Merge paths where one ends and the next starts. Unmatched endpoints delimit maximal walks."""
    alignment_keys = ["doc_id", "source_id", "shift"]
    paths = paths.withColumn("shift", F.col("source_start") - F.col("start"))
    path_starts = paths.selectExpr(*alignment_keys, "start AS node", "true AS leaves")
    path_ends = paths.selectExpr(
        *alignment_keys, "start + edges AS node", "true AS arrives"
    )
    return (
        path_starts.join(path_ends, [*alignment_keys, "node"], "full")
        .where("leaves IS NULL OR arrives IS NULL")
        .withColumn(
            "end",
            F.lead("node").over(Window.partitionBy(*alignment_keys).orderBy("node")),
        )
        .where("leaves")
        .selectExpr(
            "doc_id",
            "node AS start",
            "end - node AS edges",
            "source_id",
            "node + shift AS source_start",
        )
    )
