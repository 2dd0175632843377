"""Greedy string tiling with Karp-Rabin matching, based on Wise (1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rowtide.llm.arrays import runs
from rowtide.llm.words import compute_rolling_hashes

_FIRST_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match, down to `min_match` tokens.

    Tokens are hashes. Tiles never overlap and may appear in any order. Ties in length are broken
    by the earliest position in the item, then in the text.
    """
    item_mask = np.ones(len(item), bool)
    text_mask = np.isin(text, item)
    tiles = []
    for search_length in _search_lengths(min_match):
        heap = list(
            _find_longest_matches(item, item_mask, text, text_mask, search_length)
        )
        heapq.heapify(heap)
        while heap:
            neg_length, item_pos, text_pos = heapq.heappop(heap)
            item_view = item_mask[item_pos : item_pos - neg_length]
            text_view = text_mask[text_pos : text_pos - neg_length]
            unmarked = item_view & text_view
            if unmarked.all():
                item_view[:] = text_view[:] = False
                tiles.append(Tile(item_pos, text_pos, -neg_length))
                continue
            for start, length in np.transpose(runs(unmarked)).tolist():
                if unmarked[start] and length >= search_length:
                    heapq.heappush(heap, (-length, item_pos + start, text_pos + start))
    return tiles


def _search_lengths(min_match: int) -> Iterator[int]:
    search_length = _FIRST_SEARCH_LENGTH
    while search_length > min_match:
        yield search_length
        search_length //= 2
    yield min_match


def _unmarked_windows(
    tokens: np.ndarray, mask: np.ndarray, size: int
) -> Iterator[tuple[int, int]]:
    """Return `(start, hash)` for each window whose tokens are all unmarked (true in `mask`)."""
    prefix_sums = np.concatenate([[0], np.cumsum(mask)])
    starts = np.flatnonzero(prefix_sums[size:] - prefix_sums[:-size] == size)
    return zip(starts.tolist(), compute_rolling_hashes(tokens, size)[starts].tolist())


def _find_longest_matches(
    item: np.ndarray,
    item_mask: np.ndarray,
    text: np.ndarray,
    text_mask: np.ndarray,
    min_len: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-length, item start, text start)` per unmarked match of at least `min_len` tokens."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _unmarked_windows(item, item_mask, min_len):
        starts_by_hash[window_hash].append(start)
    matched_until: dict[int, int] = {}
    for text_pos, window_hash in _unmarked_windows(text, text_mask, min_len):
        for item_pos in starts_by_hash.get(window_hash, ()):
            if text_pos < matched_until.get(text_pos - item_pos, 0):
                continue
            max_len = min(len(item) - item_pos, len(text) - text_pos)
            item_span = slice(item_pos, item_pos + max_len)
            text_span = slice(text_pos, text_pos + max_len)
            is_match = (
                (item[item_span] == text[text_span])
                & item_mask[item_span]
                & text_mask[text_span]
            )
            length = max_len if is_match.all() else int(is_match.argmin())
            matched_until[text_pos - item_pos] = text_pos + length
            if length >= min_len:
                yield -length, item_pos, text_pos
