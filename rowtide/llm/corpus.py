"""Input for operators that compare rows: deduplicated by id, with known row count and byte size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.schema import quoted

_BYTES_PER_TASK = 2**19
_SMALL_BYTES_PER_CORE = 2**23


@dataclass(frozen=True)
class Corpus:
    rows: DataFrame
    count: int
    bytes: int

    @classmethod
    def of(cls, df: DataFrame, row_bytes: Column) -> Corpus:
        """Build a corpus from `df`, using its first column as the id and `row_bytes` as row size.

        Rows with a null id are dropped. Duplicate ids are resolved by keeping the maximum row.
        Full rows are shuffled only if duplicates exist.
        """
        key, *value_columns = df.columns
        df = df.where(F.col(key).isNotNull())
        count, max_rows_per_id, total_bytes = (
            df.groupBy(key)
            .agg(F.count("*").alias("n_rows"), F.max(row_bytes).alias("n_bytes"))
            .agg(F.count("*"), F.max("n_rows"), F.sum("n_bytes"))
            .first()
        )
        if count and max_rows_per_id > 1:
            max_row = F.max(F.struct(*value_columns)).alias("greatest")
            df = df.groupBy(key).agg(max_row).select(key, "greatest.*")
        return cls(df, count, total_bytes or 0)

    @classmethod
    def of_texts(cls, documents: DataFrame, key: str = "doc_id") -> Corpus:
        """Build a corpus of the id as a long and `text` as UTF-8 bytes, ignoring other columns."""
        df = documents.select(F.col(key).cast("long"), F.col("text").cast("binary"))
        return cls.of(df, F.octet_length("text"))

    def spread(self) -> DataFrame:
        """Return the rows, repartitioned across cores if they may fit in a single input split."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(num_cores, self.bytes // _BYTES_PER_TASK)
        if num_partitions > 1 and self.bytes < num_cores * _SMALL_BYTES_PER_CORE:
            return self.rows.repartition(num_partitions, self.rows.columns[0])
        return self.rows


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one full row per non-null `doc_id`, with the maximum text as in `Corpus.of_texts`."""
    documents = documents.where("doc_id IS NOT NULL")
    if documents.selectExpr("count(*) = count(DISTINCT doc_id)").first()[0]:
        return documents
    row = F.max_by(F.struct(*map(quoted, documents.columns)), F.struct("text"))
    return documents.groupBy("doc_id").agg(row.alias("row")).select("row.*")
