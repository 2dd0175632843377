"""A hierarchical navigable small-world (HNSW) graph for inner product search within one shard.

See Malkov and Yashunin (2018). Searches and insertions are batched so that all the work is
vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rowtide.llm.arrays import concat_ranges, runs

NO_NODE = -1

_SEARCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index in which each layer holds the first `1 / degree` of the layer below.

    Nodes are numbered in random order. `neighbours` is a flat adjacency array, stored from the
    bottom layer up with `2 * degree + 1` slots per node. Each node's last slot links to the next
    node, which keeps every node reachable.
    """

    vectors: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        sizes = _layer_sizes(len(vectors), degree)
        graph = cls(
            vectors, np.full(sum(sizes) * (2 * degree + 1), NO_NODE, np.int32), degree
        )
        n_inserted = 1
        for level, size in reversed(list(enumerate(sizes))):
            while n_inserted < size:
                # Nodes in a batch cannot find each other, so keep it small relative to the graph.
                batch = np.arange(
                    n_inserted,
                    min(
                        size, n_inserted + min(n_inserted // 16 + 1, _SEARCH_BATCH_SIZE)
                    ),
                )
                graph._insert(batch, level, beam_width)
                n_inserted += len(batch)
        for links in graph._layers():
            successors = np.roll(np.arange(len(links)), -1)
            links[:, -1] = np.where(
                (links == successors[:, None]).any(axis=1), NO_NODE, successors
            )
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top `beam_width` nodes found per query, unsorted and padded with `NO_NODE`."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level, links in reversed(list(enumerate(self._layers()))):
                nodes = self._explore(links, batch, nodes, 1 if level else beam_width)
            results.append(nodes)
        return np.concatenate(results)

    def _layers(self) -> list[np.ndarray]:
        """Return a view of `neighbours` for each layer, bottom first, with one row per node."""
        ends = np.cumsum(_layer_sizes(len(self.vectors), self.degree))
        return np.split(self.neighbours.reshape(-1, 2 * self.degree + 1), ends[:-1])

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the inner products of each query with its row of nodes."""
        products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _explore(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer until every node in each beam has been expanded."""
        nodes = np.pad(
            entry_points,
            [(0, 0), (0, beam_width - entry_points.shape[1])],
            constant_values=NO_NODE,
        )
        scores = self._nearness(queries, nodes)
        pending_scores = scores.copy()
        result = nodes.copy()
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active[:, None], nodes] = True
        while len(active):
            rows = np.arange(len(active))
            best = pending_scores.argmax(axis=1)
            has_pending = pending_scores[rows, best] > -np.inf
            if not has_pending.all():
                result[active] = nodes
                state = active, queries, nodes, scores, pending_scores
                active, queries, nodes, scores, pending_scores = (
                    array[has_pending] for array in state
                )
                continue
            pending_scores[rows, best] = -np.inf
            neighbours = links[nodes[rows, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            neighbour_scores = self._nearness(queries, neighbours)
            scores = np.hstack([scores, neighbour_scores])
            top_idx = (
                scores.argpartition(-beam_width)[:, -beam_width:]
                + rows[:, None] * scores.shape[1]
            )
            nodes = np.hstack([nodes, neighbours]).take(top_idx)
            scores = scores.take(top_idx)
            pending_scores = np.hstack([pending_scores, neighbour_scores]).take(top_idx)
        return result

    def _insert(self, new_nodes: np.ndarray, top_level: int, beam_width: int) -> None:
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for level, links in reversed(list(enumerate(self._layers()))):
            width = 1 if level > top_level else beam_width
            nodes = self._explore(links, self.vectors[new_nodes], nodes, width)
            if level <= top_level:
                selected = self._diverse(new_nodes, nodes, self.degree)
                links[new_nodes, : selected.shape[1]] = selected
                self._link_back(links, new_nodes, selected)

    def _link_back(
        self, links: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges from the selected neighbours, pruning adjacency lists that overflow."""
        max_degree = 2 * self.degree
        ranks, rows = np.nonzero(selected.T != NO_NODE)
        order = np.argsort(selected[rows, ranks], kind="stable")
        targets = selected[rows, ranks][order]
        sources = new_nodes[rows][order]
        starts, counts = runs(targets)
        targets = targets[starts]
        counts = np.minimum(counts, max_degree)
        reverse_links = np.full((len(targets), counts.max()), NO_NODE, np.int32)
        reverse_links[np.arange(counts.max()) < counts[:, None]] = sources[
            concat_ranges(starts, counts)
        ]
        candidates = -np.sort(
            -np.hstack([links[targets, :max_degree], reverse_links]), axis=1
        )
        links[targets, :max_degree] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            links[targets[batch], :max_degree] = self._diverse(
                targets[batch], candidates[batch], max_degree
            )

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select each base node's nearest candidates using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the base node are ranked last.
        """
        scores = self._nearness(self.vectors[base_nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(x, order, 1) for x in (candidates, scores)
        )
        vectors = self.vectors.take(candidates, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            pruned[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :count], 1
        )


def _layer_sizes(n_nodes: int, degree: int) -> list[int]:
    sizes = [n_nodes]
    while sizes[-1] >= 2 * degree:
        sizes.append(sizes[-1] // degree)
    return sizes
