"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

The index is a table with one row per shard, so it can be persisted and reused. Queries are sent to
every shard in blocks of bounded size, and the per-shard results are merged. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm.arrays import mix64, concat_ranges, runs
from rowtide.llm.corpus import Corpus
from rowtide.llm.hnsw import NO_NODE, HnswGraph
from rowtide.llm.tasks import prepare_workers
from rowtide.sinks.scratch import materialized

_QUERY_BATCH_SIZE = 256

# Duplicate vectors share a node. `vec_ids` is ordered by node; `copies` is each node's row count.
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "dimensions": pa.int32(),
        "degree": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "copies": pa.list_(pa.int32()),
        "vectors": pa.list_(pa.float64()),
        "neighbours": pa.list_(pa.int32()),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Index (`vec_id`, `embedding`) rows, hash-partitioned by id into shards of about `shard_rows`.

    Search cost per shard is roughly independent of its size, so for large query workloads use the
    largest shards that fit in a task's memory.

    Null vectors, zero vectors and vectors with a null or non-finite component are excluded. Rows
    with a null id are dropped, duplicate ids keep the row with the maximum vector, and other
    columns are ignored. Vectors with different dimensions are never compared.
    """
    if degree < 2:
        raise ValueError("The degree must be at least 2.")
    prepare_workers(embeddings.sparkSession)
    corpus = _filter_valid_embeddings(embeddings)
    num_shards = max(math.ceil(corpus.count / shard_rows), 1)

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vec_ids = table["vec_id"].to_numpy()
        vectors = _to_matrix(table["embedding"])
        _, first_indices, inverse = np.unique(
            vectors, return_index=True, return_inverse=True, axis=0
        )
        node_hashes = mix64(vec_ids[first_indices].astype(np.uint64))[inverse]
        order = np.argsort(node_hashes, kind="stable")
        starts, rows_per_node = runs(node_hashes[order])
        vectors = vectors[order[starts]]
        graph = HnswGraph.build(_scale_to_float32(vectors), degree, beam_width)
        arrays = vec_ids[order], rows_per_node, vectors.ravel(), graph.neighbours
        index_row = table["shard"][0].as_py(), vectors.shape[1], degree, *arrays
        return pa.table([[value] for value in index_row], schema=_SHARD_SCHEMA)

    return materialized(
        corpus.rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)))
        .repartition(_task_count(embeddings, num_shards), "dimensions", "shard")
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, from_arrow_schema(_SHARD_SCHEMA))
    )


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 20, beam_width: int = 96
) -> DataFrame:
    """Find the approximate top `k` rows by inner product for each query (`vec_id`, `embedding`).

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, which is exact in double precision.
    The row with the query's own id is excluded, and ties are broken by ascending id. A larger
    `beam_width` improves recall. Invalid and duplicate query rows are handled as in `build_index`.
    An empty index or empty query set returns no rows.
    """
    prepare_workers(index.sparkSession)
    queries = _filter_valid_embeddings(queries)
    num_shards, shard_rows = index.agg(
        F.max("shard") + 1, F.max(F.size("vec_ids"))
    ).first()
    # Each side is replicated per partition of the other, so shard-sized blocks minimize shuffling.
    num_shards = num_shards or 1
    num_blocks = max(math.ceil(queries.count / (shard_rows or 1)), 1)
    group_cols = ["dimensions", "shard", "block"]
    num_tasks = _task_count(index, num_shards * num_blocks)

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            _search_shard(shard, block, k, max(beam_width, k + 1))
            if len(shard) and len(block)
            else []
        )
        return pa.Table.from_batches(list(batches), _SEARCH_RESULT_SCHEMA)

    replicated_index_df = index.withColumn(
        "block", F.expr(f"explode(sequence(0L, {num_blocks - 1}))")
    )
    replicated_queries_df = queries.rows.withColumns(
        {
            "shard": F.expr(f"explode(sequence(0L, {num_shards - 1}))"),
            "block": F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)),
        }
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicated_index_df.repartition(num_tasks, *group_cols)
        .groupBy(*group_cols)
        .cogroup(
            replicated_queries_df.repartition(num_tasks, *group_cols).groupBy(
                *group_cols
            )
        )
        .applyInArrow(search_block, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> Corpus:
    valid_df = (
        embeddings.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .where(
            "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        )
        .withColumn("dimensions", F.size("embedding"))
    )
    return Corpus.of(valid_df, F.col("dimensions") * 8)


def _task_count(df: DataFrame, num_groups: int) -> int:
    """Allocate at least one task per group regardless of data size, as graph work is CPU-bound."""
    return (
        max(num_groups, 4 * df.sparkSession.sparkContext.defaultParallelism)
        if num_groups > 1
        else 1
    )


def _to_flat_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks])


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return _to_flat_array(column).reshape(len(column), -1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale so products cannot overflow, then cast to float32, which is enough for traversal."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> Iterator[pa.RecordBatch]:
    vec_ids = _to_flat_array(shard["vec_ids"])
    rows_per_node = _to_flat_array(shard["copies"])
    vectors = _to_flat_array(shard["vectors"]).reshape(len(rows_per_node), -1)
    node_offsets = np.cumsum(rows_per_node) - rows_per_node
    graph = HnswGraph(
        _scale_to_float32(vectors),
        _to_flat_array(shard["neighbours"]),
        shard["degree"][0].as_py(),
    )
    for batch_start in range(0, len(block), _QUERY_BATCH_SIZE):
        query_batch = block.slice(batch_start, _QUERY_BATCH_SIZE)
        queries = _to_matrix(query_batch["embedding"])
        candidates = graph.search(_scale_to_float32(queries, axis=1), beam_width)
        exact_scores = np.array(
            [
                (vectors[node_ids] * query).sum(axis=1)
                for query, node_ids in zip(queries, candidates)
            ]
        )
        query_indices, candidate_indices = np.nonzero(candidates != NO_NODE)
        nodes = candidates[query_indices, candidate_indices]
        # Duplicates tie on score, so only a node's first k rows, excluding the query, can be top k.
        counts = np.minimum(rows_per_node[nodes], k + 1)
        query_ids = np.repeat(query_batch["vec_id"].to_numpy()[query_indices], counts)
        neighbour_ids = vec_ids[concat_ranges(node_offsets[nodes], counts)]
        scores = np.repeat(exact_scores[query_indices, candidate_indices], counts)
        order = np.lexsort((neighbour_ids, -scores, query_ids))
        order = order[(neighbour_ids != query_ids)[order]]
        starts, sizes = runs(query_ids[order])
        top_k = order[concat_ranges(starts, np.minimum(sizes, k))]
        yield pa.record_batch(
            [query_ids[top_k], neighbour_ids[top_k], scores[top_k]],
            schema=_SEARCH_RESULT_SCHEMA,
        )
