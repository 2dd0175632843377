"""A fastText-style text classifier using supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A text is represented
by its mean embedding, which a softmax layer maps to class probabilities. Both are trained with
stochastic gradient descent. See Joulin et al., "Bag of tricks for efficient text classification".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.arrays import sorted_unique
from rowtide.llm.tasks import chunk_by_size, prepare_workers, chunk_texts
from rowtide.llm.words import TokenizedTexts, compute_rolling_hashes
from rowtide.operators.frames import create_literal_df

_TABLE_BITS = 18
_MAX_NGRAM_SIZE = 4
_INIT_SCALE = 1e-6
_OUTPUT_LEARNING_RATE = 0.02
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Two reserved rows follow the hashed rows. The end-of-text feature occurs once per text, so its
# weight encodes the text length. A word that repeats the previous word also contributes to a shared
# row, weighted about as much as its own n-grams, so repetition is detected regardless of the word.
_END_OF_TEXT = 2**_TABLE_BITS
_REPEATED_WORD = _END_OF_TEXT + 1
_TABLE_ROWS = _REPEATED_WORD + 1


@dataclass(frozen=True)
class SubwordClassifier:
    classes: tuple[object, ...]
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 6000,
        max_bytes: int = 2**24,
        dimensions: int = 8,
        epochs: int = 4,
        learning_rate: float = 3.0,
    ) -> SubwordClassifier:
        """Train on the documents (`doc_id`, `text`) that have a label (`doc_id`, `label`).

        The sample is limited to the first `max_examples` distinct (text, label) pairs ordered by
        text hash, skipping texts that would take the total over `max_bytes`. Ids are used only as
        the join key. Null labels are dropped, null text is treated as empty, and other columns are
        ignored.
        """
        sample = _sample_examples(documents, labels, max_examples, max_bytes)
        classes = tuple(sorted({label for label, _ in sample}))
        targets = [classes.index(label) for label, _ in sample]
        bags = _build_feature_bags([text for _, text in sample])

        rng = np.random.default_rng(0)
        model = cls(
            classes,
            np.zeros((_TABLE_ROWS, dimensions), np.float32),
            rng.normal(0, dimensions**-0.5, (dimensions, len(classes))).astype(
                np.float32
            ),
            np.zeros(len(classes), np.float32),
        )
        order = [
            example for _ in range(epochs) for example in rng.permutation(len(bags))
        ]
        grad_sq_sums = np.full(_TABLE_ROWS, _INIT_SCALE, np.float32)
        for step, example in enumerate(order):
            rate = learning_rate * (1 - step / len(order))
            model._descend(*bags[example], targets[example], rate, grad_sq_sums)
        return model

    def _descend(
        self,
        indices: np.ndarray,
        weights: np.ndarray,
        target: int,
        rate: float,
        grad_sq_sums: np.ndarray,
    ) -> None:
        """Apply one gradient descent step on a single example's cross-entropy loss.

        `grad_sq_sums` accumulates each embedding's squared gradients to scale down its step size
        (AdaGrad). Otherwise the few features common to all texts would dominate informative ones.
        """
        vectors = self.embeddings.take(indices, axis=0)
        mean_embedding = weights @ vectors
        error = _softmax(mean_embedding @ self.output + self.bias)
        error[target] -= 1
        grad = self.output @ error
        grad_sq_sums[indices] += weights**2 * (grad @ grad)
        self.embeddings[indices] = vectors - np.outer(
            rate * weights / np.sqrt(grad_sq_sums[indices]), grad
        )
        self.output[:] -= rate * _OUTPUT_LEARNING_RATE * np.outer(mean_embedding, error)
        self.bias[:] -= rate * _OUTPUT_LEARNING_RATE * error

    def probability(
        self, spark: SparkSession, text: Column | str, label: object
    ) -> Column:
        """Return a column with the predicted probability of `label` for the full text.

        Null text is treated as empty. An unseen label scores 0, and a model trained on no examples
        returns 0.5.
        """
        if label not in self.classes:
            return F.lit(0.0 if self.classes else 0.5)
        prepare_workers(spark)
        # Averaging commutes with the output layer, so broadcast only one logit per row and class.
        logit_table = spark.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )
        bias = self.bias
        class_index = self.classes.index(label)

        @F.arrow_udf("double")
        def class_probability(texts: pa.Array) -> pa.Array:
            logits = [
                [
                    class_logits.take(indices).mean(dtype=np.float64)
                    for class_logits in logit_table.value
                ]
                for _, chunk in chunk_texts(texts)
                for indices in _hash_features(chunk)
            ]
            return pa.array(
                _softmax(np.reshape(logits, (-1, len(bias))) + bias)[:, class_index]
            )

        return class_probability(text)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list[tuple[object, bytes]]:
    """Select examples using only text hashes and sizes, then collect just the selected texts."""
    text = F.nvl("text", F.lit("")).cast("binary")
    keyed = documents.select(
        "doc_id", F.xxhash64(text).alias("key"), text.alias("text")
    )
    examples = (
        keyed.select("doc_id", "key", F.octet_length("text").alias("size"))
        .join(labels.select("doc_id", "label").dropna(), "doc_id")
        .select("key", "label", "size")
        .distinct()
    )
    selected, remaining_bytes = [], max_bytes
    for key, label, size in (
        examples.orderBy("key", "label").limit(max_examples).collect()
    ):
        if size <= remaining_bytes:
            selected.append((key, label))
            remaining_bytes -= size
    keys = create_literal_df(
        documents.sparkSession, [[key] for key, _ in selected], {"key": "bigint"}
    )
    texts = dict(
        keyed.join(F.broadcast(keys), "key", "semi").drop("doc_id").distinct().collect()
    )
    return [(label, bytes(texts[key])) for key, label in selected]


def _build_feature_bags(texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature indices and their relative frequencies.

    All bags are views into two large arrays, whose memory is released to the operating system after
    training. The process would retain the memory of thousands of small arrays.
    """
    bounds = np.cumsum(
        [0, *(len(sorted_unique(indices)) for indices in _hash_features(texts))]
    )
    all_indices = np.empty(bounds[-1], np.int32)
    all_weights = np.empty(bounds[-1], np.float32)
    bags = [
        (all_indices[start:end], all_weights[start:end])
        for start, end in pairwise(bounds)
    ]
    for (unique_indices, weights), indices in zip(bags, _hash_features(texts)):
        unique_indices[:], counts = np.unique(indices, return_counts=True)
        weights[:] = counts / len(indices)
    return bags


def _hash_features(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield the embedding indices of each text's words, word bigrams and character n-grams."""
    for chunk in chunk_by_size(np.array([len(text) for text in texts]), 2**20):
        words = TokenizedTexts.of(texts[chunk])
        hashes = words.hashes()
        unigrams = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.uint32)
        bigrams = (
            compute_rolling_hashes(hashes, 2) >> np.uint64(64 - _TABLE_BITS)
        ).astype(np.uint32)
        repeat_lengths = (hashes[1:] == hashes[:-1]) * (words.ends - words.starts + 1)[
            1:
        ]
        for text, (start, end) in zip(texts[chunk], pairwise(words.bounds.tolist())):
            bigram_slice = slice(start, max(end - 1, start))
            repeat_features = np.full(
                repeat_lengths[bigram_slice].sum() * _MAX_NGRAM_SIZE, _REPEATED_WORD
            )
            word_features = (
                unigrams[start:end],
                bigrams[bigram_slice],
                repeat_features,
                [_END_OF_TEXT],
            )
            yield np.concatenate(
                [*word_features, *_hash_character_ngrams(text)], dtype=np.intp
            )


def _hash_character_ngrams(text: bytes) -> Iterator[np.ndarray]:
    characters = np.frombuffer(
        f" {text.decode(errors='replace')} ".encode("utf-32-le"), np.uint32
    )
    ngrams = characters * _HASH_MULTIPLIER
    for size in range(2, _MAX_NGRAM_SIZE + 1):
        ngrams = (ngrams[:-1] + characters[size - 1 :]) * _HASH_MULTIPLIER
        yield ngrams >> np.uint32(32 - _TABLE_BITS)
