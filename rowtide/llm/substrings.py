"""Cross-document substring deduplication by De Bruijn graph compaction.

`de_bruijn` finds the walks that a document shares with an earlier source document. The graph
branches wherever such a walk joins or leaves its source, so the source's path between consecutive
junctions is a non-branching path, or unitig. Each unitig is read once from its source, regardless
of how many documents repeat it, and each document's words are verified against it before removal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm import de_bruijn
from rowtide.llm.arrays import runs
from rowtide.llm.corpus import Corpus
from rowtide.llm.tasks import prepare_workers, chunk_texts, workspace
from rowtide.llm.words import TokenizedTexts
from rowtide.sinks.scratch import materialized

_DIGEST_BYTES = 16
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def remove_duplicate_substrings(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats confined to a single document are kept.

    Returns one row per document with `doc_id`, `text` (the remaining text, with its original
    whitespace), `n_words`, `n_removed` and `spans`. Each span holds the 0-based word range
    [`start`, `end`) and the location of the same words in an earlier document, which is not
    necessarily the earliest.

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Rows with
    a null id are dropped, duplicate ids keep the row with the maximum text, and other columns are
    ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = documents.sparkSession
    prepare_workers(spark)
    corpus = Corpus.of_texts(documents)
    with workspace(spark) as stage:
        walks_df = de_bruijn.repeated_walks(corpus, window, stage)
        candidates_df = materialized(
            _find_candidate_matches(
                walks_df, _build_unitigs(walks_df, corpus.rows, window)
            )
        )
    return (
        corpus.spread()
        .join(candidates_df, "doc_id", "left")
        .mapInArrow(
            partial(_deduplicate_batches, window=window),
            from_arrow_schema(_RESULT_SCHEMA),
        )
        .withColumn("text", F.col("text").cast("string"))
    )


def _digest(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()[:_DIGEST_BYTES]


def _build_unitigs(walks_df: DataFrame, texts_df: DataFrame, window: int) -> DataFrame:
    """Return each source's junctions (at most one per word) and digests of the paths between them."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for text, junctions in zip(batch["text"], batch["junctions"]):
                words = text.as_py().split()
                paths = (
                    words[start : end + window - 1]
                    for start, end in pairwise(junctions.as_py())
                )
                digests.append(b"".join(map(_digest, paths)))
            yield batch.drop_columns("text").append_column(
                "digests", pa.array(digests, "binary")
            )

    return (
        walks_df.selectExpr(
            "source_id", "explode(array(source_start, source_start + edges)) AS node"
        )
        .distinct()
        .groupBy("source_id")
        .agg(F.sort_array(F.collect_list("node")).alias("junctions"))
        .join(texts_df.withColumnRenamed("doc_id", "source_id"), "source_id")
        .mapInArrow(
            compute_digests, "source_id long, junctions array<int>, digests binary"
        )
    )


def _find_candidate_matches(walks_df: DataFrame, unitigs_df: DataFrame) -> DataFrame:
    """Collect the unitigs traversed by each document's walks, at most one per word."""
    start_position = F.expr("int(array_position(junctions, source_start))")
    num_unitigs = (
        F.expr("int(array_position(junctions, source_start + edges))") - start_position
    )
    digests = F.substring(
        "digests", (start_position - 1) * _DIGEST_BYTES + 1, num_unitigs * _DIGEST_BYTES
    )
    junctions = F.slice("junctions", start_position, num_unitigs + 1)
    candidate = F.struct(
        "start", "source_id", junctions.alias("junctions"), digests.alias("digests")
    )
    return (
        walks_df.join(unitigs_df, "source_id")
        .select("doc_id", candidate.alias("claim"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("claim")).alias("claims"))
    )


def _verify_spans(
    words: list[bytes], candidates: list[dict], window: int
) -> list[dict]:
    """Return the spans within candidate matches whose words match the source's digests."""
    spans = []
    for candidate in candidates:
        source_starts = candidate["junctions"]
        digests = candidate["digests"]
        offset = candidate["start"] - source_starts[0]
        span = None
        for i, (source_start, source_end) in enumerate(pairwise(source_starts)):
            start = source_start + offset
            end = source_end + offset + window - 1
            if not digests.startswith(_digest(words[start:end]), i * _DIGEST_BYTES):
                span = None
                continue
            if span is None:
                span = dict(
                    start=start,
                    source_id=candidate["source_id"],
                    source_start=source_start,
                )
                spans.append(span)
            span["end"] = end
    return spans


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """Return the text with the spans removed, and the number of words removed."""
    tokenized = TokenizedTexts.of([text])
    is_removed = np.zeros(len(tokenized.starts), bool)
    for span in spans:
        is_removed[span["start"] : span["end"]] = True
    boundaries = np.append(tokenized.starts, tokenized.ends[-1])
    segments = (
        tokenized.data[boundaries[i] : boundaries[i + n]]
        for i, n in zip(*runs(is_removed))
        if not is_removed[i]
    )
    return b"".join(segments).rstrip(), int(is_removed.sum())


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in chunk_texts(batch["text"]):
            documents = batch[row_slice].to_pylist()
            for document, text, n_words in zip(
                documents, texts, TokenizedTexts.of(texts).counts.tolist()
            ):
                candidates = document.pop("claims")
                spans = (
                    _verify_spans(text.split(), candidates, window)
                    if candidates
                    else []
                )
                document.update(n_words=n_words, n_removed=0, spans=spans)
                if spans:
                    document["text"], document["n_removed"] = _remove_spans(text, spans)
            yield pa.RecordBatch.from_pylist(documents, _RESULT_SCHEMA)
