"""Small corpora with odd rows. All texts are made up for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "ONE", "é ß 漢字 🙂", "\x00 \x0b \x1f"]
CONFLICTING_COLUMNS = [
    "count",
    "node",
    "start",
    "label",
    "key",
    "score",
    "shard",
    "kept",
    "piece",
    "a.b",
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_df(spark, data, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns that collide with operators' internal names."""
    data = spark.createDataFrame(list(data), schema).repartition(3)
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in data.columns]
    return data.selectExpr("*", *(f"-1 AS `{name}`" for name in extra_columns))


def with_edge_case_rows(texts):
    """Return (id, text) rows, plus a duplicate of the first row and a row with a null ID."""
    return [*enumerate(texts), (0, texts[0]), (None, texts[0])]


def write_table(output_dir, name, **columns) -> str:
    pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
