"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, TPAMI 2020).

Nodes are numbered in random order, so each layer's nodes are a prefix of the layer below. A layer is a
matrix with one row of neighbours per node, padded with -1. Insertion and search are vectorized over
batches, so the inner loops run in NumPy. Similarity is measured by inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from labmeter.llm.batches import lengths_to_offsets, find_run_starts

_INSERT_BATCH = 256
_SEARCH_BATCH = 512
_VISITED_FLAGS = 1 << 26
_BLOCK_BYTES = 1 << 18
_EXPANSIONS_PER_STEP = 4


class HnswGraph:
    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        """Create a graph from the flat adjacency array ``neighbours``, or with no edges if it is omitted."""
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((-(-shapes[-1][0] // degree), degree))
        offsets = lengths_to_offsets([num_rows * width for num_rows, width in shapes])
        self.vectors = vectors
        self.neighbours = (
            np.full(offsets[-1], -1, dtype=np.int32)
            if neighbours is None
            else neighbours
        )
        self.layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.neighbours, offsets[1:-1]), shapes)
        ]

    def insert(self, start: int, end: int, beam: int) -> None:
        """Insert the nodes in ``[start, end)``. All earlier nodes must already be in the graph."""
        num_inserted = max(start, 1)
        while num_inserted < end:
            new_nodes = np.arange(
                num_inserted,
                min(
                    num_inserted + min(num_inserted, _INSERT_BATCH, self._batch_size()),
                    end,
                ),
            )
            self._insert(new_nodes, beam)
            num_inserted += len(new_nodes)

    def beam_for(
        self,
        target_recall: float,
        k: int,
        queries: np.ndarray,
        num_nodes: int,
        beam: int,
    ) -> int:
        """Increase the beam width until recall@k over the first ``num_nodes`` nodes reaches ``target_recall``."""
        if len(queries) and num_nodes > beam:
            exact_top_k = np.stack(
                [
                    np.argpartition(-(self.vectors[:num_nodes] @ query), k)[:k].copy()
                    for query in queries
                ]
            )
            while (
                beam < num_nodes
                and (self.search(queries, beam)[:, None] == exact_top_k[..., None])
                .any(2)
                .mean()
                < target_recall
            ):
                beam += beam // 4
        return beam

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, padded with -1."""
        results = []
        for start in range(0, len(queries), self._batch_size()):
            batch = queries[start : start + self._batch_size()]
            nodes = np.zeros((len(batch), 1), dtype=np.int32)
            for layer in reversed(self.layers):
                nodes, _ = self._walk(
                    layer,
                    batch,
                    nodes,
                    beam if layer is self.layers[0] else _EXPANSIONS_PER_STEP,
                )
            results.append(nodes)
        return np.vstack(results)

    def _batch_size(self) -> int:
        return max(1, min(_SEARCH_BATCH, _VISITED_FLAGS // len(self.vectors)))

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        """Connect a batch of nodes to their nearest neighbours, both in the graph and within the batch."""
        vectors = self.vectors[new_nodes]
        pairwise_scores = vectors @ vectors.T
        np.fill_diagonal(pairwise_scores, -np.inf)
        nodes = np.zeros((len(new_nodes), 1), dtype=np.int32)
        for layer in reversed(self.layers):
            layer_nodes = new_nodes[new_nodes < len(layer)]
            size = len(layer_nodes)
            nodes, scores = self._walk(
                layer, vectors, nodes, beam if size else _EXPANSIONS_PER_STEP
            )
            if size:
                candidates = np.hstack([nodes[:size], np.tile(layer_nodes, (size, 1))])
                nearest = _select_top_k(
                    candidates,
                    np.hstack([scores[:size], pairwise_scores[:size, :size]]),
                    beam,
                )
                layer[layer_nodes] = self._diverse(*nearest, layer.shape[1])
                self._link_back(layer, layer_nodes)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple:
        """Run beam search on one layer, expanding the best unexpanded nodes until none remain in the beam."""
        rows = np.arange(len(queries))
        # The padding value -1 indexes the extra last column, which is always marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), dtype=bool)
        visited[:, -1] = True
        nodes, scores = _select_top_k(
            entry_points, self._visit(queries, rows, entry_points, visited), beam
        )
        frontier_scores = scores.copy()
        while len(rows := rows[frontier_scores[rows].max(axis=1) > -np.inf]):
            candidates = []
            candidate_scores = []
            active_scores = frontier_scores[rows]
            for _ in range(_EXPANSIONS_PER_STEP):
                best_idx = (np.arange(len(rows)), active_scores.argmax(axis=1))
                candidates.append(
                    np.where(
                        (active_scores[best_idx] > -np.inf)[:, None],
                        layer[nodes[rows, best_idx[1]]],
                        -1,
                    )
                )
                candidate_scores.append(
                    self._visit(queries, rows, candidates[-1], visited)
                )
                active_scores[best_idx] = -np.inf
            merged_scores = np.hstack([scores[rows], *candidate_scores])
            top_indices = np.argpartition(-merged_scores, beam - 1, axis=1)[:, :beam]
            top_indices += np.arange(len(rows))[:, None] * merged_scores.shape[1]
            nodes[rows] = np.hstack([nodes[rows], *candidates]).take(top_indices)
            frontier_scores[rows] = np.hstack([active_scores, *candidate_scores]).take(
                top_indices
            )
            scores[rows] = merged_scores.take(top_indices)
        return np.where(scores > -np.inf, nodes, -1), scores

    def _visit(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        visited: np.ndarray,
    ) -> np.ndarray:
        """Mark ``nodes`` as visited and return their scores, with ``-inf`` for those the query had already visited."""
        flat_indices = rows[:, None] * visited.shape[1] + nodes
        seen = visited.take(flat_indices)
        visited.put(flat_indices, True)
        return np.where(
            seen, -np.inf, self._scores(queries[rows], np.where(seen, 0, nodes))
        )

    def _scores(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the inner product of each vector with every node in the corresponding row of ``nodes``."""
        return np.vstack(
            [
                (block @ vectors[rows, :, None])[..., 0]
                for rows, block in self._gathered(nodes)
            ]
        )

    def _gathered(self, nodes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices of ``nodes`` with their vectors, in blocks sized to fit the CPU cache."""
        step = max(1, _BLOCK_BYTES // (nodes.shape[1] * self.vectors[0].nbytes))
        for start in range(0, len(nodes), step):
            yield slice(start, start + step), self.vectors.take(
                nodes[start : start + step], axis=0
            )

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours from candidates sorted by score, using the HNSW diversity heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the node itself, which
        stops edges from concentrating in dense clusters. The best pruned candidates fill any remaining slots.
        """
        is_closer = np.vstack(
            [
                block @ block.mT > scores[rows, None]
                for rows, block in self._gathered(candidates)
            ]
        )
        is_pruned = scores == -np.inf
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                is_closer[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        sort_order = np.argsort(is_pruned, axis=1, kind="stable")[:, :max_degree]
        selected = np.take_along_axis(
            np.where(scores > -np.inf, candidates, -1), sort_order, axis=1
        )
        return np.pad(
            selected, ((0, 0), (0, max_degree - selected.shape[1])), constant_values=-1
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges from the first half of each new node's neighbours, then prune their neighbour lists."""
        top_neighbours = layer[new_nodes, : max(1, layer.shape[1] // 2)]
        sort_order = np.argsort(top_neighbours.ravel(), kind="stable")[
            np.count_nonzero(top_neighbours < 0) :
        ]
        targets = top_neighbours.ravel()[sort_order]
        sources = np.repeat(new_nodes, top_neighbours.shape[1])[sort_order]
        is_new_edge = ~(layer[targets] == sources[:, None]).any(axis=1)
        targets = targets[is_new_edge]
        sources = sources[is_new_edge]
        starts = find_run_starts(targets)
        counts = np.diff(starts, append=len(targets))
        # Bucket targets by their number of new edges to reduce padding.
        buckets = np.ceil(np.log2(counts) / 2)
        for bucket in set(buckets.tolist()):
            run_starts = starts[buckets == bucket]
            run_lengths = counts[buckets == bucket]
            offsets = np.arange(run_lengths.max())
            new_candidates = np.where(
                offsets < run_lengths[:, None],
                sources.take(run_starts[:, None] + offsets, mode="clip"),
                -1,
            )
            nodes = targets[run_starts]
            candidates = np.hstack([layer[nodes], new_candidates])
            scores = self._scores(self.vectors[nodes], candidates)
            scores[candidates < 0] = -np.inf
            layer[nodes] = self._diverse(
                *_select_top_k(candidates, scores, candidates.shape[1]), layer.shape[1]
            )


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` nodes and scores in descending score order, padded if there are fewer than ``k``."""
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    padding = ((0, 0), (0, k - top_indices.shape[1]))
    return (
        np.pad(
            np.take_along_axis(nodes, top_indices, axis=1), padding, constant_values=-1
        ),
        np.pad(
            np.take_along_axis(scores, top_indices, axis=1),
            padding,
            constant_values=-np.inf,
        ),
    )
