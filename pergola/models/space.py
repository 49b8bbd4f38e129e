"""A k-d tree, used both to partition a table into cells and to search one cell within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Squared distances are compared at this precision so that floating-point error does not break ties.
RANK_DECIMALS = 9

_BLOCK_POINTS = 512

# A distant query can have every leaf within its search radius and be equidistant from every point. To bound working
# memory, batch sizes therefore count (query, leaf) pairs and (query, point) pairs.
_LEAF_PAIR_BATCH_SIZE = 3_000_000
_POINT_PAIR_BATCH_SIZE = 128_000
_BOX_BATCH_SIZE = 16_000


@dataclass
class KdTree:
    """A k-d tree stored breadth-first. A node's children are ``left`` and ``left + 1``; ``left`` is -1 for a leaf."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def split(cls, points: np.ndarray, max_points: float, min_points: int) -> KdTree:
        """Build a tree by median splits until leaves have at most ``max_points``, never going below ``min_points``."""
        nodes, queue = [], [np.arange(len(points))]
        while len(nodes) < len(queue):
            point_idx, queue[len(nodes)] = queue[len(nodes)], None
            node_split = (
                _find_median_split(points[point_idx], min_points)
                if len(point_idx) > max_points
                else None
            )
            nodes.append((*node_split, len(queue)) if node_split else (0, 0.0, -1))
            if node_split:
                goes_left = points[point_idx, node_split[0]] <= node_split[1]
                queue += [point_idx[goes_left], point_idx[~goes_left]]
        return cls(*map(np.array, zip(*nodes)))

    def enclose(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounding boxes of the leaves and propagate them up to the internal nodes."""
        self.low = np.full((len(self.left), low.shape[1]), np.inf)
        self.high = -self.low
        self.low[leaves], self.high[leaves] = low, high
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            self.low[node], self.high[node] = self.low[children].min(0), self.high[
                children
            ].max(0)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        while (active_idx := np.flatnonzero(self.left[nodes] >= 0)).size:
            parents = nodes[active_idx]
            nodes[active_idx] = self.left[parents] + (
                points[active_idx, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) index pairs for the leaves within each point's radius, excluding its own leaf."""
        home_leaves, pairs = self.home(points), []
        stack = [(np.arange(len(points)), np.zeros(len(points), np.int64))]
        while stack:
            point_idx, nodes = stack.pop()
            if len(point_idx) > _BOX_BATCH_SIZE:
                stack += zip(np.array_split(point_idx, 2), np.array_split(nodes, 2))
                continue
            coordinates = points[point_idx]
            box_offsets = coordinates - np.minimum(
                np.maximum(coordinates, self.low[nodes]), self.high[nodes]
            )
            in_radius = np.einsum(
                "ij,ij->i", box_offsets, box_offsets
            ) <= _add_tie_tolerance(sq_radii[point_idx])
            point_idx = point_idx[in_radius]
            nodes = nodes[in_radius]
            is_inner = self.left[nodes] >= 0
            pairs.append(
                np.stack([point_idx, nodes], dtype=np.int32)[
                    :, ~is_inner & (nodes != home_leaves[point_idx])
                ]
            )
            if is_inner.any():
                stack.append(
                    (
                        np.repeat(point_idx[is_inner], 2),
                        (self.left[nodes[is_inner], None] + [0, 1]).ravel(),
                    )
                )
        return tuple(np.concatenate(pairs, axis=1))


class PointIndex:
    """Nearest-neighbour index over the points of one cell. Ties go to the point with the lower index."""

    def __init__(self, points: np.ndarray, k: int):
        self.points, self.k = points, min(k, len(points))
        self.tree = KdTree.split(points, _BLOCK_POINTS, self.k)
        self.blocks = dict(
            _group_by_key(np.arange(len(points)), self.tree.home(points))
        )
        boxes = np.array(
            [
                (points[block].min(0), points[block].max(0))
                for block in self.blocks.values()
            ]
        )
        self.tree.enclose(np.array(list(self.blocks)), boxes[:, 0], boxes[:, 1])

    def nearest(
        self,
        queries: np.ndarray,
        slack: float = 1.0,
        sq_radii: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and rounded squared distances of each query's k nearest points, nearest first.

        Results beyond a query's squared search radius in ``sq_radii`` are not guaranteed to be the nearest.
        """
        best_idx = np.full((len(queries), self.k), len(self.points))
        sq_dists = np.full(best_idx.shape, np.inf)
        sq_radii = np.broadcast_to(sq_radii, len(queries))
        for rows in _batch_slices(
            len(queries), _LEAF_PAIR_BATCH_SIZE // len(self.blocks)
        ):
            batch = queries[rows]
            results = (best_idx[rows], sq_dists[rows])
            self._visit(batch, np.arange(len(batch)), self.tree.home(batch), *results)
            self._visit(
                batch,
                *self.tree.within(
                    batch, np.minimum(sq_dists[rows, -1] / slack**2, sq_radii[rows])
                ),
                *results,
            )
        return best_idx, sq_dists

    def _visit(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        leaves: np.ndarray,
        best_idx: np.ndarray,
        sq_dists: np.ndarray,
    ) -> None:
        """For each (query, leaf) pair, merge the leaf's points into the query's results in place."""
        for leaf, leaf_query_idx in _group_by_key(query_idx, leaves):
            for rows in _batch_slices(
                len(leaf_query_idx), _POINT_PAIR_BATCH_SIZE // len(self.blocks[leaf])
            ):
                self._improve(
                    queries, leaf_query_idx[rows], self.blocks[leaf], best_idx, sq_dists
                )

    def _improve(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        block: np.ndarray,
        best_idx: np.ndarray,
        sq_dists: np.ndarray,
    ) -> None:
        """Merge one block into the results, prefiltering with a matrix product before computing exact distances."""
        origin = self.points[block[0]]
        centred_queries = queries[query_idx] - origin
        centred_points = self.points[block] - origin
        query_sq_norms = np.square(centred_queries).sum(1)
        point_sq_norms = np.square(centred_points).sum(1)
        partial_sq_dists = centred_queries @ (-2 * centred_points.T) + point_sq_norms
        threshold = sq_dists[query_idx, -1] - query_sq_norms
        if np.isinf(threshold).any():
            threshold = np.minimum(
                threshold, np.partition(partial_sq_dists, self.k - 1)[:, self.k - 1]
            )
        threshold = _add_tie_tolerance(threshold) + 1e-13 * (
            query_sq_norms + point_sq_norms.max()
        )
        row, column = np.divmod(
            np.flatnonzero(~(partial_sq_dists > threshold[:, None])), len(block)
        )

        hit_queries = query_idx[row]
        hit_points = block[column]
        hit_sq_dists = np.round(
            squared_distances(queries[hit_queries], self.points[hit_points]),
            RANK_DECIMALS,
        )
        updated_idx = np.unique(hit_queries)
        merged_queries = np.concatenate([hit_queries, np.repeat(updated_idx, self.k)])
        merged_points = np.concatenate([hit_points, best_idx[updated_idx].ravel()])
        merged_sq_dists = np.concatenate([hit_sq_dists, sq_dists[updated_idx].ravel()])
        order = np.lexsort((merged_points, merged_sq_dists, merged_queries))
        top_k = order[
            np.searchsorted(merged_queries[order], updated_idx)[:, None]
            + np.arange(self.k)
        ]
        best_idx[updated_idx], sq_dists[updated_idx] = (
            merged_points[top_k],
            merged_sq_dists[top_k],
        )


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances along the last axis, summing in column order."""
    return sum(np.square(a[..., axis] - b[..., axis]) for axis in range(a.shape[-1]))


def _add_tie_tolerance(sq_dists: np.ndarray) -> np.ndarray:
    """Widen squared distances to include everything that could round to the same value."""
    return sq_dists + np.abs(sq_dists) * 1e-13 + 10.0**-RANK_DECIMALS


def _find_median_split(points: np.ndarray, min_points: int) -> tuple[int, float] | None:
    """Return the most balanced split on the widest axis that leaves ``min_points`` on both sides, or None."""
    for axis in np.argsort(-np.abs(points - points.mean(0)).sum(0)):
        values, counts = np.unique(points[:, axis], return_counts=True)
        min_child_sizes = np.minimum(counts.cumsum(), len(points) - counts.cumsum())
        if min_child_sizes.max() >= min_points:
            return int(axis), float(values[min_child_sizes.argmax()])
    return None


def _batch_slices(n_items: int, batch_size: int) -> Iterator[slice]:
    step = max(batch_size, 1)
    return (slice(start, start + step) for start in range(0, n_items, step))


def _group_by_key(
    items: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(items[order], starts[1:]))
