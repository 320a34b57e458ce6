"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, SODA 1993).

Each node partitions its fingerprints at the median distance to one of them, the vantage point. By the
triangle inequality, a query at distance ``d`` from that point can only have neighbours within
``radius`` among the fingerprints at ``d - radius`` to ``d + radius``, so one subtree can often be pruned.

Distances between unrelated fingerprints concentrate around the median, so at radius 3 over half of the
queries must visit both subtrees. However, a pair that close differs in at most one bit of either the
high or the low 32 bits. Building one tree per half allows searching each at radius 1, where only a
quarter of the queries visit both subtrees, and the search cost grows as n^1.35 instead of n^1.63.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ALL_BITS = np.uint64(2**64 - 1)
_LOW_HALF = np.uint64(2**32 - 1)
_NODE = np.dtype([("point", "u8"), ("mask", "u8"), ("radius", "i8"), ("bound", "i8")])
_CANDIDATE_POINTS = 8
_TRIAL_FINGERPRINTS = 512


class HammingBall(NamedTuple):
    """The set of fingerprints that differ from a query in at most ``radius`` of the bits in ``mask``."""

    mask: np.uint64
    radius: int


def search_regions(radius: int) -> list[list[HammingBall]]:
    """Return two regions, each an intersection of balls, that together cover all neighbours within ``radius``."""
    return [
        [HammingBall(mask, radius // 2), HammingBall(_ALL_BITS, radius)]
        for mask in (_LOW_HALF, ~_LOW_HALF)
    ]


def hamming_distances(
    a: np.ndarray, b: np.ndarray, mask: np.ndarray | None = None
) -> np.ndarray:
    return np.bitwise_count(a ^ b if mask is None else (a ^ b) & mask)


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in heap order. Node ``i`` has the inner child ``2i``, which holds the
    fingerprints within distance ``bound`` of its ``point``, and the outer child ``2i + 1``.
    """

    nodes: np.ndarray

    @classmethod
    def fit(
        cls, fingerprints: np.ndarray, num_leaves: int, region: Sequence[HammingBall]
    ) -> VantageTree:
        """Build a balanced tree for searching ``region``. ``num_leaves`` is rounded up to a power of two."""
        nodes = np.zeros(1 << max(num_leaves - 1, 0).bit_length(), dtype=_NODE)
        stack = [(1, np.random.default_rng(0).permutation(np.sort(fingerprints)))]
        while stack:
            node_id, members = stack.pop()
            if node_id < len(nodes) and len(members) > 1:
                nodes[node_id] = point, mask, _, bound = min(
                    _find_best_split(members, ball) for ball in region
                )[1:]
                is_inner = hamming_distances(members, point, mask) <= bound
                stack += [
                    (2 * node_id, members[is_inner]),
                    (2 * node_id + 1, members[~is_inner]),
                ]
        return cls(nodes)

    @property
    def leaves(self) -> int:
        return len(self.nodes)

    def home(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the leaf index of each fingerprint."""
        node_ids = np.ones(len(fingerprints), dtype=np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = self.nodes.take(node_ids)
            node_ids = 2 * node_ids + (
                hamming_distances(fingerprints, nodes["point"], nodes["mask"])
                > nodes["bound"]
            )
        return node_ids - self.leaves

    def reach(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf with the indices of the queries whose search region may overlap it."""
        stack = [(1, np.arange(len(queries)))]
        while stack:
            node_id, indices = stack.pop()
            if not len(indices):
                continue
            if node_id >= self.leaves:
                yield node_id - self.leaves, indices
                continue
            point, mask, radius, bound = self.nodes[node_id].item()
            distances = hamming_distances(queries[indices], point, mask)
            stack += [
                (2 * node_id, indices[distances <= bound + radius]),
                (2 * node_id + 1, indices[distances > bound - radius]),
            ]


def _find_best_split(fingerprints: np.ndarray, ball: HammingBall) -> tuple:
    """Try a few vantage points using the ball's mask and return the best split's cost and node fields.

    The cost is the fraction of fingerprints a query must still be compared with, plus the imbalance.
    Fingerprints that are identical in one half cannot be split on it, so their node uses all 64 bits.
    """
    points = fingerprints[:_CANDIDATE_POINTS]
    sample = fingerprints[-_TRIAL_FINGERPRINTS:]
    histograms = [
        np.bincount(row, minlength=65)
        for row in hamming_distances(points[:, None], sample, ball.mask)
    ]
    cdf = np.cumsum(histograms, axis=1) / len(sample)
    bounds = np.abs(cdf - 0.5).argmin(axis=1)

    def evaluate_cdf(distances: np.ndarray) -> np.ndarray:
        return np.where(
            distances < 0, 0, cdf[np.arange(len(points)), distances.clip(0, 64)]
        )

    inner_frac = evaluate_cdf(bounds)
    compared_frac = inner_frac * evaluate_cdf(bounds + ball.radius) + (
        1 - inner_frac
    ) * (1 - evaluate_cdf(bounds - ball.radius))
    costs = compared_frac + np.abs(inner_frac - 0.5)
    best_idx = costs.argmin()
    return costs[best_idx], points[best_idx], *ball, bounds[best_idx]
