"""Language identification by cross-parsing, following Ziv and Merhav (1993).

A text is split greedily, from left to right, into the longest phrases that occur in a language's
training sample. The phrase count times the log of the sample length estimates the text's
cross-entropy, and the language with the lowest estimate is selected.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.suffix_automaton import PADDING, CrossParser
from rowtide.llm.tasks import prepare_workers, chunk_texts
from rowtide.operators.frames import create_literal_df

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LANE_BYTES = 256
_CHUNK_BYTES = 2**22
_LETTERS_ONLY = bytes(
    b if b > 127 or bytes([b]).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    samples: tuple[bytes, ...]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        texts_per_language: int = 128,
        sample_bytes: int = 2**18,
    ) -> LanguageModel:
        """Train a model on the `text` and `lang` columns; other columns are ignored.

        The training sample is bounded: each language uses its first `texts_per_language` distinct
        texts in hash order, truncated to an equal share of the total `sample_bytes` budget. Allow
        about 50 KB per language; a worker needs about 300 times the total in memory. Rows with a
        null language or no letters are dropped.
        """
        keyed_df = examples.where(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
        ).select(
            F.xxhash64("text", "lang").alias("key"),
            F.col("lang").cast("string"),
            "text",
        )
        row_number = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
        ranked_df = (
            keyed_df.select("key", "lang").distinct().withColumn("place", row_number)
        )
        sampled_rows = ranked_df.where(F.col("place") <= texts_per_language).collect()
        languages = tuple(sorted({row.lang for row in sampled_rows}))
        byte_budget = sample_bytes // max(len(languages), 1)

        keys_df = create_literal_df(
            examples.sparkSession, sampled_rows, {"key": "bigint"}
        )
        excerpt = F.substring(
            "text", F.regexp_instr("text", F.lit(_LETTER)), byte_budget
        )
        excerpts_df = (
            keyed_df.join(F.broadcast(keys_df), "key", "semi")
            .select("lang", excerpt)
            .distinct()
        )
        texts = _remove_boilerplate_lines(excerpts_df.collect())
        return cls(
            languages,
            tuple(
                _build_balanced_sample(texts[language], byte_budget)
                for language in languages
            ),
        )

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with the full text's `language` and a `score` from 0 to 1.

        Case, digits and ASCII punctuation are ignored, and ties are broken by language name in
        ascending order. Null texts and texts with no letters get `und` with score 0, as do all
        texts if the model has no languages.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
            )
        prepare_workers(spark)

        @F.arrow_udf("struct<language: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            chunk_costs = [
                self.costs(chunk) for _, chunk in chunk_texts(texts, _CHUNK_BYTES)
            ]
            costs = np.concatenate([np.empty((0, len(self.languages))), *chunk_costs])
            predictions = pa.array(self.languages).take(costs.argmin(axis=1))
            scores = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
            has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            predictions = pc.if_else(has_letter, predictions, UNDETERMINED)
            scores = pc.if_else(has_letter, scores, 0.0)
            return pa.StructArray.from_arrays(
                [predictions, scores], ["language", "score"]
            )

        return predict_language(text)

    def costs(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return phrase counts per text and language, normalized for each language's sample length.

        Texts are split into 256-byte lanes for vectorized parsing, so one long text is as fast as
        many short ones. Phrases end at lane boundaries, which affects all languages equally.
        """
        texts = [_normalize_text(text) for text in texts]
        lane_counts = np.array([-(-len(text) // _LANE_BYTES) for text in texts])
        padded = (
            text.ljust(n * _LANE_BYTES, bytes([PADDING]))
            for text, n in zip(texts, lane_counts)
        )
        lanes = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        )
        phrase_counts = np.stack(
            [parser.phrases(lanes) for parser in _get_parsers(self.samples)], axis=1
        )
        bits = np.log2([len(sample) + 2 for sample in self.samples])
        return np.add.reduceat(phrase_counts, np.cumsum(lane_counts) - lane_counts) * (
            bits / bits.max()
        )


@lru_cache(maxsize=1)
def _get_parsers(samples: tuple[bytes, ...]) -> list[CrossParser]:
    """Build and cache the parsers on each worker, as automata are far larger than their samples."""
    return [CrossParser(sample) for sample in samples]


def _normalize_text(text: bytes) -> bytes:
    """Return the text's words in lowercase, separated and surrounded by single spaces."""
    lowercased = text.decode(errors="replace").lower().encode()
    return b" ".join([b"", *lowercased.translate(_LETTERS_ONLY).split(), b""])


def _remove_boilerplate_lines(
    examples: Sequence[tuple[str, str]],
) -> dict[str, list[bytes]]:
    """Group normalized texts by language, dropping lines that occur in more than one text.

    Shared lines, such as licenses and footers, are rarely in the language of their text. A text
    with no unique lines keeps all of its lines.
    """
    lines_by_text = [
        [_normalize_text(line.encode()) for line in text.splitlines()]
        for _, text in examples
    ]
    doc_frequency = Counter(line for lines in lines_by_text for line in set(lines))
    texts_by_language = defaultdict(list)
    for (language, _), lines in zip(examples, lines_by_text):
        unique_lines = [
            line for line in lines if doc_frequency[line] == 1 and line.strip()
        ]
        texts_by_language[language].append(
            _normalize_text(b"".join(unique_lines or lines))
        )
    return texts_by_language


def _build_balanced_sample(texts: list[bytes], max_bytes: int) -> bytes:
    """Sample up to `max_bytes` evenly across texts, reallocating unused budget to longer texts."""
    sample = b""
    for i, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        byte_budget = (max_bytes - len(sample)) // (len(texts) - i)
        start = max(len(text) - byte_budget, 0) // 2
        sample += text[start : start + byte_budget]
    return sample
