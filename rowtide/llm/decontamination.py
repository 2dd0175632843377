"""Detect documents that contain benchmark items, even with their passages reordered.

Each n-gram of `min_match` tokens in an item is a seed. Documents are joined map-side against a
broadcast seed index, so the join never shuffles the corpus. The seeds that a document shares with
an item give an upper bound on tile coverage, and greedy string tiling runs only on pairs that could
reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm.arrays import concat_ranges, runs, sorted_unique
from rowtide.llm.corpus import Corpus
from rowtide.llm.tasks import prepare_workers, chunk_texts
from rowtide.llm.tiling import Tile, find_greedy_tiles
from rowtide.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, compute_rolling_hashes
from rowtide.operators.frames import union_by_name
from rowtide.sinks.scratch import materialized

_PUNCTUATION_BEYOND_ASCII = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32()))),
    }
)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    broadcast_bytes: int = 2**24,
) -> DataFrame:
    """Find documents whose tiles cover at least `min_coverage` of a benchmark item's tokens.

    Tokens are lowercased alphanumeric runs. A tile has at least `min_match` tokens, so shorter
    items never match. A benchmark (`item_id`, `text`) with more text than `broadcast_bytes` is
    hashed into buckets of about that size, with one corpus scan per bucket.

    Returns `doc_id`, `item_id`, `coverage` and `tiles` (`item_start`, `text_start`, `length`).

    Null and empty texts never match, and long texts are not truncated. In both tables, rows with a
    null id are dropped, rows are deduplicated by id keeping the maximum text, and other columns are
    ignored. If either table is empty, the result is empty.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = Corpus.of_texts(documents).spread()
    items = Corpus.of_texts(benchmark, "item_id")
    n_buckets = max(math.ceil(items.bytes / broadcast_bytes), 1)

    def search_bucket(bucket: int) -> DataFrame:
        bucket_items = items.rows.where(
            F.pmod(F.xxhash64("item_id"), F.lit(n_buckets)) == bucket
        )
        bucket_items = bucket_items.where(F.octet_length("text") > 0).collect()
        broadcast_index = spark.sparkContext.broadcast(
            _SeedIndex.of(bucket_items, min_match)
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, chunk in chunk_texts(batch["text"]):
                    doc_ids = batch["doc_id"][rows].to_numpy()
                    matches = broadcast_index.value.matches(
                        doc_ids, chunk, min_coverage
                    )
                    yield pa.RecordBatch.from_pylist(list(matches), _MATCH_SCHEMA)

        try:
            return materialized(
                texts.mapInArrow(match_batches, from_arrow_schema(_MATCH_SCHEMA))
            )
        finally:
            broadcast_index.unpersist()

    return union_by_name(search_bucket(bucket) for bucket in range(n_buckets))


def build_contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Report `contaminated`, `n_items` matched, and the best `item_id` and `coverage` per `doc_id`.

    Coverage ties are broken by lowest item id. Clean documents have a null item and coverage 0.
    """
    best_matches = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    doc_ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(best_matches, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0) AS coverage",
    )


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    decoded = pa.array(
        [text.decode(errors="replace") for text in texts], pa.large_string()
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(decoded), _PUNCTUATION_BEYOND_ASCII, " "
    )
    return TokenizedTexts.of(
        normalized.cast(pa.large_binary()).to_pylist(), ALPHANUMERIC_TABLE
    )


@dataclass(frozen=True)
class _SeedIndex:
    """An index from sorted seed hashes to their offsets in a flat array of benchmark item tokens.

    `sieve` is a bitmap of seed hash prefixes that rejects most non-matching n-grams before the
    binary search.
    """

    size: int
    item_ids: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    sieve: np.ndarray
    sieve_shift: np.uint64

    @classmethod
    def of(cls, items: Sequence[tuple[int, bytes]], ngram_size: int) -> _SeedIndex:
        tokenized = _tokenize([text for _, text in items])
        tokens, (_, offsets) = tokenized.hashes(), tokenized.windows(ngram_size)
        hashes = compute_rolling_hashes(tokens, ngram_size)[offsets]
        order = np.argsort(hashes)
        prefix_bits = min(len(hashes).bit_length() + 6, 25)
        bitmap = np.zeros(2**prefix_bits, bool)
        shift = np.uint64(64 - prefix_bits)
        bitmap[hashes >> shift] = True
        item_ids = np.array([item_id for item_id, _ in items], np.int64)
        return cls(
            ngram_size,
            item_ids,
            tokens,
            tokenized.bounds,
            hashes[order],
            offsets[order],
            bitmap,
            shift,
        )

    def matches(
        self, doc_ids: np.ndarray, texts: Sequence[bytes], min_coverage: float
    ) -> Iterator[dict]:
        tokenized = _tokenize(texts)
        tokens, (doc_indices, offsets) = tokenized.hashes(), tokenized.windows(
            self.size
        )
        hashes = compute_rolling_hashes(tokens, self.size)[offsets]
        candidates = np.flatnonzero(self.sieve[hashes >> self.sieve_shift])
        hits = candidates[self._find(hashes[candidates])[1] > 0]
        for start, count in zip(*runs(doc_indices[hits])):
            doc_idx = doc_indices[hits[start]]
            doc_tokens = tokens[
                tokenized.bounds[doc_idx] : tokenized.bounds[doc_idx + 1]
            ]
            for item_idx in self._within_reach(
                hashes[hits[start : start + count]], min_coverage
            ):
                item_tokens = self.tokens[
                    self.bounds[item_idx] : self.bounds[item_idx + 1]
                ]
                tiles = find_greedy_tiles(item_tokens, doc_tokens, self.size)
                coverage = sum(tile.length for tile in tiles) / len(item_tokens)
                if coverage >= min_coverage:
                    pair = {
                        "doc_id": doc_ids[doc_idx],
                        "item_id": self.item_ids[item_idx],
                    }
                    yield {**pair, "coverage": coverage, "tiles": sorted(tiles)}

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of the seeds matching each hash."""
        starts = np.searchsorted(self.hashes, hashes)
        return starts, np.searchsorted(self.hashes, hashes, side="right") - starts

    def _within_reach(self, hashes: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return the indices of items that reach `min_coverage` when these seeds may overlap."""
        offsets = np.sort(
            self.places[concat_ranges(*self._find(sorted_unique(hashes)))]
        )
        coverage_gains = np.minimum(
            np.diff(offsets, append=len(self.tokens)), self.size
        )
        items = np.searchsorted(self.bounds, offsets, side="right") - 1
        starts, _ = runs(items)
        items = items[starts]
        n_covered = np.add.reduceat(coverage_gains, starts)
        return items[
            n_covered / (self.bounds[items + 1] - self.bounds[items]) >= min_coverage
        ]
