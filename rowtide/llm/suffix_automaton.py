"""Greedy cross-parsing of texts into the longest substrings of a sample, via a suffix automaton."""

from __future__ import annotations

import numpy as np

PADDING = 0


class CrossParser:
    """A sample's suffix automaton, stored as a complete transition table.

    When the current phrase cannot be extended within the sample, the table transitions to the state
    for the next phrase's first byte. Each entry is twice the next state's row offset, plus 1 if a
    new phrase starts. A byte missing from the sample is its own phrase, and `PADDING` is skipped.
    """

    def __init__(self, sample: bytes) -> None:
        alphabet = sorted(set(sample) - {PADDING})
        unknown = len(alphabet)
        padding = len(alphabet) + 1
        width = len(alphabet) + 2
        self._symbols = np.full(256, unknown, np.int32)
        self._symbols[alphabet] = range(len(alphabet))
        self._symbols[PADDING] = padding

        edges = _build_suffix_automaton(
            self._symbols[np.frombuffer(sample, np.uint8)].tolist()
        )
        self._between_phrases = len(edges) * width
        table = np.full(
            (len(edges) + 1, width), 2 * self._between_phrases + 1, np.int32
        )
        for symbol, target in edges[0].items():
            table[:, symbol] = 2 * target * width + 1
        indices = [
            state * width + symbol for state, row in enumerate(edges) for symbol in row
        ]
        table.flat[indices] = [
            2 * target * width for row in edges for target in row.values()
        ]
        table[:, padding] = 2 * np.arange(len(table)) * width
        self._table = table.ravel()

    def phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes, vectorized across columns."""
        states = np.full(byte_matrix.shape[1], self._between_phrases, np.int32)
        counts = np.zeros(byte_matrix.shape[1], np.int32)
        for row in byte_matrix:
            states = self._table.take(states + self._symbols.take(row))
            counts += states & 1
            states >>= 1
        return counts


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build each state's transitions as in Blumer et al. (1985). State 0 is the initial state."""
    edges: list[dict[int, int]] = [{}]
    max_lengths, suffix_links, last = [0], [-1], 0

    def add_state(state_edges: dict[int, int], length: int, link: int) -> int:
        edges.append(state_edges)
        max_lengths.append(length)
        suffix_links.append(link)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, max_lengths[last] + 1, 0)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), max_lengths[state] + 1, suffix_links[target]
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges
