"""Entry points for corpus preparation. Each job reads full tables from a data directory.

The tables are `documents`, `labels`, `benchmark`, `pages` and `embeddings`; see the README for
their schemas. The jobs return row-level reports; the underlying operators also produce texts and
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import decontamination, extraction, neighbours, packing, sharding, warc
from rowtide.llm.inputs import (
    default_tokenizer_path,
    in_fold,
    quality_score,
    read_table,
)
from rowtide.llm.language import LanguageModel
from rowtide.llm.near_duplicates import find_near_duplicate_groups
from rowtide.llm.substrings import remove_duplicate_substrings
from rowtide.operators.joins import lookup_join
from rowtide.sinks.scratch import materialized, resolve_output_dir


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.nvl(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, shingle_words, similarity)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each page's record metadata."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    n_written = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = materialized(
        warc.read_archives(spark, archive_dir).select(
            warc.parse_page_id("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            warc.parse_page_id("refers_to").alias("refers_to"),
        )
    )
    if (n_valid := records.where("page_id IS NOT NULL").count()) != n_written:
        raise OSError(
            f"Of {n_written} records written to {archive_dir}, {n_valid} can be read."
        )
    responses = records.where("record_type = 'response'")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(lookup_join(revisits, payloads, "refers_to"))


def salvage_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all valid WARC records in `archive_dir` and the corrupt byte ranges between them."""
    return warc.read_archives(spark, archive_dir)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Report whether each document contains a benchmark item, and its highest-coverage match."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = decontamination.find_benchmark_matches(
        documents, benchmark, min_match, min_coverage
    )
    return decontamination.build_contamination_report(documents, matches)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    score = quality_score(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", in_fold(1, of=3).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a fifth of the documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = LanguageModel.train(documents.where(~in_fold(0, of=5)))
    return documents.select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        model.identify(spark, "text").alias("guess"),
    ).selectExpr("doc_id", "held_out", "guess.language AS lang_pred", "guess.score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    return (
        read_table(spark, data_dir, "pages")
        .select(
            "page_id", "url", extraction.extract_main_text(spark, "html").alias("text")
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack tokenized document chunks into training sequences and return each chunk's position."""
    documents = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_into_pieces(
        documents, tokenizer_file or default_tokenizer_path(), capacity
    )
    hashed_chunks = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack(hashed_chunks, capacity)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`.

    All embeddings other than the query itself are candidates.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % query_every == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries, k
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign all documents to shards balanced by row count, co-locating identical texts."""
    documents = read_table(spark, data_dir, "documents")
    text_bytes = F.nvl("text", F.lit("")).cast("binary")
    doc_metadata = documents.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return doc_metadata.join(
        sharding.assign_shards(documents, shards), "doc_id"
    ).selectExpr(
        *doc_metadata.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )
