"""Vectorized word tokenization, and hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from rowtide.llm.arrays import mix64, concat_ranges

# Lookup tables that flag word bytes. All non-ASCII bytes count as word bytes.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` has the words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], word_bytes: bytes = NON_WHITESPACE_TABLE
    ) -> TokenizedTexts:
        data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes ^ (lengths.astype(np.uint64) * _HASH_BASE))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `size`-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def compute_rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each window of `size` word hashes, indexed by window start."""
    num_windows = max(len(hashes) - size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, size):
        window_hashes *= _HASH_BASE
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes
