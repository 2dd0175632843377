"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory that holds its auxiliary
tables. All stages except the last return the same columns as their input. Each result is
materialized to shared storage, so losing an executor only requires recomputing the current stage.

Every stage handles empty input, and long texts are never truncated. All stages except the first
drop rows with a null `doc_id` and deduplicate by `doc_id`, keeping the row whose text sorts last.
Columns other than `doc_id`, `text` and `n_chars` pass through unchanged, including nulls,
regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import packing
from rowtide.llm.corpus import deduplicate_by_doc_id
from rowtide.llm.decontamination import find_benchmark_matches
from rowtide.llm.inputs import default_tokenizer_path, quality_score, read_table
from rowtide.llm.near_duplicates import find_near_duplicate_groups
from rowtide.llm.substrings import remove_duplicate_substrings
from rowtide.schema import quoted
from rowtide.sinks.scratch import materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as an empty string."""
    return docs.where(quality_score(docs, read_table(spark, sf_dir, "labels")) >= 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group. Texts with no words never match."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = find_near_duplicate_groups(docs).where(~F.col("kept"))
    return _select_matching_columns(
        docs, docs.join(duplicates.select("doc_id"), "doc_id", "anti")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings found in an earlier document, and drop documents that lose every word.

    Null and empty texts are kept. `n_chars` is recomputed, and is null when the text is null.
    """
    deduplicated = remove_duplicate_substrings(docs).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    metadata = deduplicate_by_doc_id(docs).drop("text", "n_chars")
    texts = deduplicated.select(
        "doc_id", "text", F.length("text").cast("long").alias("n_chars")
    )
    return _select_matching_columns(docs, metadata.join(texts, "doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    docs = deduplicate_by_doc_id(docs)
    matches = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return _select_matching_columns(
        docs, docs.join(matches.select("doc_id"), "doc_id", "anti")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token IDs, sequence ID and offset.

    A null or empty text produces a single piece containing only the EOS token.
    """
    pieces = packing.tokenize_into_pieces(
        docs, default_tokenizer_path(), compressed=True
    )
    packed = packing.pack(pieces).withColumn(
        "token_ids", packing.decompress_token_ids("token_ids", "length")
    )
    metadata_columns = [
        *pieces.drop("token_ids").columns,
        F.crc32("token_ids").alias("ids_crc32"),
    ]
    return packed.select(*metadata_columns, "sequence_id", "offset", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def _select_matching_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*map(quoted, docs.columns))
