"""Best-fit decreasing bin packing of tokenized documents into training sequences.

Only documents longer than a sequence are split. See Ding et al., "Fewer truncations improve
language modeling" (2024). Pieces are hash-partitioned into pools of bounded size that are packed in
parallel. Each pool has the corpus's length distribution, so the overhead is about one sequence per
pool.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import Corpus
from rowtide.llm.tasks import prepare_workers, chunk_texts
from rowtide.llm.tokens import TOKEN_ID_DTYPE, shared_encoder
from rowtide.sinks.scratch import materialized

_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    compressed: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split into pieces of up to `capacity` ids.

    Only a document's first piece can be shorter than `capacity`. Returns `doc_id`, `piece`
    (0-based), `start` (token offset in the document), `length` and `token_ids` (32-bit
    little-endian). Set `compressed` to reduce storage and shuffle size, and decode the ids with
    `decompress_token_ids`.

    A null or empty text produces only the EOS token. Rows with a null id are dropped, duplicate ids
    keep the row with the maximum text, and other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(doc_id: int, ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // bytes_per_token
        boundaries = [
            0,
            *range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity),
        ]
        for piece, (start, stop) in enumerate(pairwise(boundaries)):
            piece_bytes = ids[start * bytes_per_token : stop * bytes_per_token]
            yield doc_id, piece, start, stop - start, (
                _compress(piece_bytes) if compressed else piece_bytes
            )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in chunk_texts(batch["text"]):
                encoded = map(shared_encoder(tokenizer_broadcast.value).encode, texts)
                pieces = [
                    piece
                    for doc_id, ids in zip(
                        batch["doc_id"][row_slice].to_pylist(), encoded
                    )
                    for piece in split_into_pieces(doc_id, ids + eos_bytes)
                ]
                column_names = ["doc_id", "piece", "start", "length", "token_ids"]
                yield pa.record_batch(list(zip(*pieces)), column_names)

    return (
        Corpus.of_texts(documents)
        .spread()
        .mapInArrow(
            tokenize_batches,
            "doc_id long, piece long, start long, length long, token_ids binary",
        )
        .withColumn("piece", F.col("piece").cast("int"))
    )


def decompress_token_ids(token_ids: Column | str, length: Column | str) -> Column:
    """Decompress a `compressed` piece into `length` 32-bit little-endian token ids."""

    @F.arrow_udf("binary")
    def decompress_pieces(pieces: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(
            map(_decompress, pieces.to_pylist(), lengths.to_pylist()), pa.binary()
        )

    return decompress_pieces(token_ids, length)


def _compress(ids: bytes) -> bytes:
    """Split ids into byte planes and compress them; the high-order planes compress very well."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress(piece: bytes, length: int) -> bytes:
    planes = pa.decompress(
        piece, length * TOKEN_ID_DTYPE.itemsize, "zstd", asbytes=True
    )
    return (
        np.frombuffer(planes, np.uint8).reshape(TOKEN_ID_DTYPE.itemsize, -1).T.tobytes()
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, pieces_per_pool: int = 2**17
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Existing `sequence_id` and `offset` columns are replaced, and other columns are preserved. Ties
    on length are broken by `doc_id` and `piece`, so the result is independent of input order. Empty
    input returns no rows.
    """
    prepare_workers(pieces.sparkSession)
    pieces = materialized(pieces.drop("sequence_id", "offset"))
    num_pools = max(math.ceil(pieces.count() / pieces_per_pool), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(_LONGEST_FIRST)
        bin_ids, offsets = pack_best_fit(pool["length"].to_pylist(), capacity)
        sequence_ids = np.array(bin_ids) * num_pools + pool["pool"].to_numpy()
        assignments = pool.select(["doc_id", "piece"]).append_column(
            "sequence_id", [sequence_ids]
        )
        return assignments.append_column("offset", [offsets])

    pool_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_pools)).alias("pool")
    assignments_df = (
        pieces.select(
            F.col("doc_id").cast("long"), F.col("piece").cast("int"), "length", pool_id
        )
        .groupBy("pool")
        .applyInArrow(
            pack_pool, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    return pieces.join(assignments_df, ["doc_id", "piece"])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, with the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin that fits it; return bin ids and offsets."""
    open_bins = _BinSegmentTree(capacity)
    num_bins = 0
    bin_ids = []
    offsets = []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(f"A piece of {length} tokens does not go into {capacity}.")
        remaining, bin_id = open_bins.take_tightest(length) or (capacity, num_bins)
        num_bins = max(num_bins, bin_id + 1)
        if remaining > length:
            open_bins.put(remaining - length, bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
    return bin_ids, offsets


class _BinSegmentTree:
    """Segment tree over open bins, with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so a single descent finds the
    best-fit bin in O(log capacity) time, regardless of the number of bins.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, remaining: int, bin_id: int) -> None:
        self._bins.setdefault(remaining, []).append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its remaining capacity and id, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return remaining, bin_id

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node = node // 2
