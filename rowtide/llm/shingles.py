"""Word shingle sets, MinHash signatures and exact pairwise intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from rowtide.llm.arrays import mix64, concat_ranges, runs, sorted_unique
from rowtide.llm.words import TokenizedTexts, compute_rolling_hashes

SIGNATURE_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")

_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_PRODUCT = 2048


def build_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with A-Z lowercased.

    A text with fewer than `shingle_words` words becomes one shingle. A text with no words has none.
    """
    tokenized = TokenizedTexts.of([text.lower() for text in texts])
    word_hashes = tokenized.hashes()
    shingles = compute_rolling_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(tokenized.bounds.tolist()):
        if end - start >= shingle_words:
            shingle_sets.append(
                sorted_unique(shingles[start : end - shingle_words + 1])
            )
        else:
            shingle_sets.append(
                compute_rolling_hashes(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def compute_minhash_signatures(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature row per set.

    The fraction of positions at which two signatures match estimates their Jaccard similarity.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    hashes = mix64(np.concatenate(shingle_sets)).astype(np.uint32)
    permuted = np.empty_like(hashes)
    signatures = np.zeros((len(shingle_sets), SIGNATURE_TOKENS), TOKEN_DTYPE)
    for i, multiplier in enumerate(_PERMUTATIONS):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return signatures


def compute_intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes as a strictly upper triangular matrix."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    starts, counts = runs(shingles[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    for chunk_start in range(0, len(starts), _SHINGLES_PER_PRODUCT):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_PRODUCT)
        columns = np.arange(len(starts[chunk]))
        incidence = np.zeros((len(shingle_sets), len(columns)), np.float32)
        incidence[
            set_indices[concat_ranges(starts[chunk], counts[chunk])],
            np.repeat(columns, counts[chunk]),
        ] = 1
        intersection_sizes += incidence @ incidence.T
    return np.triu(intersection_sizes, 1).astype(np.int64)
