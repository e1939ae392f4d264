"""Vantage-point trees (Yianilos, 1993) for Hamming distance search over 64-bit fingerprints."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ALL_BITS = 2**64 - 1
_VANTAGE_TRIALS = 4
_MAX_CELLS_PER_BLOCK = 2**20


@dataclass(frozen=True)
class Metric:
    """Hamming distance over the bits in ``mask``, with search radius ``reach``."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        """Return the masked Hamming distance from each point to ``vantage``."""
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).view(np.int8)


@dataclass(frozen=True)
class _Fork:
    """An internal node that routes points within ``radius`` of ``vantage`` to ``inner``.

    An integer child is a leaf index.
    """

    metric: Metric
    vantage: np.uint64
    radius: int
    inner: "_Fork | int"
    outer: "_Fork | int"


class VantagePointTree:
    """A tree that recursively partitions distinct points at the median distance to a vantage point.

    Each internal node uses the first of ``metrics`` that distinguishes its points, so a search
    finds every pair that is within the search radius under all metrics.
    """

    def __init__(self, points: np.ndarray, metrics: tuple[Metric, ...], leaf_size: int):
        self.leaves: list[np.ndarray] = []
        shuffled_indices = np.random.default_rng(0).permutation(np.argsort(points))
        self.root = self._grow(points, shuffled_indices, metrics, leaf_size)

    def descend(
        self, queries: np.ndarray, nearby: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each visited leaf's index with the indices of the queries routed to it.

        If ``nearby`` is set, queries go to every leaf that could contain a match. By the triangle
        inequality, the distances from a vantage point to a query and to its match differ by at
        most the search radius, so subtrees entirely outside that range are pruned.
        """
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            distances = node.metric.distances(queries[query_indices], node.vantage)
            search_radius = node.metric.reach if nearby else 0
            stack.append(
                (node.inner, query_indices[distances <= node.radius + search_radius])
            )
            stack.append(
                (node.outer, query_indices[distances > node.radius - search_radius])
            )

    def _grow(
        self,
        points: np.ndarray,
        indices: np.ndarray,
        metrics: tuple[Metric, ...],
        leaf_size: int,
    ) -> _Fork | int:
        if len(indices) <= leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        subset = points[indices]
        metric = next(
            metric for metric in metrics if metric.distances(subset, subset[0]).any()
        )
        _, vantage, radius = min(
            _find_median_split(subset, metric, candidate)
            for candidate in subset[:_VANTAGE_TRIALS]
        )
        inside = metric.distances(subset, vantage) <= radius
        # Rotate the candidate vantage points to the end so that child nodes try different ones.
        inner, outer = (
            np.roll(indices[mask], -_VANTAGE_TRIALS) for mask in (inside, ~inside)
        )
        children = [
            self._grow(points, side, metrics, leaf_size) for side in (inner, outer)
        ]
        return _Fork(metric, vantage, radius, *children)


def _find_median_split(
    points: np.ndarray, metric: Metric, vantage: np.uint64
) -> tuple[float, np.uint64, int]:
    """Return (fraction of pairs not pruned, vantage, radius) for the most balanced split."""
    distances = metric.distances(points, vantage)
    cdf = np.cumsum(np.bincount(distances))[:-1] / len(points)
    radius = int(np.argmin(np.abs(cdf - 0.5)))
    inner_visit_rate = np.mean(distances <= radius + metric.reach)
    outer_visit_rate = np.mean(distances > radius - metric.reach)
    return (
        cdf[radius] * inner_visit_rate + (1 - cdf[radius]) * outer_visit_rate,
        vantage,
        radius,
    )


class ShardIndex:
    """An index of one shard's fingerprints for range searches up to ``max_distance``."""

    def __init__(
        self, fingerprints: np.ndarray, metrics: tuple[Metric, ...], max_distance: int
    ):
        self.residents = fingerprints
        self.max_distance = max_distance
        self.tree = VantagePointTree(fingerprints, metrics, leaf_size=128)

    def spanning_links(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Link each non-root fingerprint to its connected component's root in the match graph."""
        nodes, node_ids = np.unique(
            np.concatenate([self.residents, queries]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for point_indices, query_indices in self._close_pairs(queries):
            _union(
                roots,
                node_ids[point_indices],
                node_ids[len(self.residents) + query_indices],
            )
        roots = _find(roots, np.arange(len(nodes)))
        has_parent = roots != np.arange(len(nodes))
        return nodes[has_parent], nodes[roots[has_parent]]

    def _close_pairs(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for leaf, query_indices in self.tree.descend(queries, nearby=True):
            point_indices = self.tree.leaves[leaf]
            batch_size = _MAX_CELLS_PER_BLOCK // max(len(point_indices), 1)
            for batch in np.split(
                query_indices, range(batch_size, len(query_indices), batch_size)
            ):
                distances = np.bitwise_count(
                    self.residents[point_indices, None] ^ queries[batch]
                )
                rows, cols = np.divmod(
                    np.flatnonzero(distances <= self.max_distance), len(batch)
                )
                yield point_indices[rows], batch[cols]


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each node's union-find root, applying path compression to ``parents`` in place."""
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[roots] = parents[ancestors]
        roots = parents[roots]
    parents[nodes] = roots
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
