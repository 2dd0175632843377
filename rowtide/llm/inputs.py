"""Shared inputs for the jobs and the pipeline: tables, the tokenizer and quality labels."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.classifier import SubwordClassifier


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir` without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit a classifier on the training split and return the probability of quality 1 for `text`."""
    train_labels = labels.where(~in_fold(1, of=3)).select(
        "doc_id", F.col("quality").alias("label")
    )
    model = SubwordClassifier.train(documents, train_labels)
    return model.probability(documents.sparkSession, "text", label=1)
