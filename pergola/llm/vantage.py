"""Vantage-point trees over 64-bit fingerprints using Hamming distance.

Each node partitions its points by distance to a vantage point. By the triangle inequality, that distance differs
by at most ``max_distance`` for two points within ``max_distance`` of each other. Extending the inner partition
``max_distance`` beyond the radius thus keeps every close pair in one partition, so each can be searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pergola.llm.blocks import mix64

_LEAF_POINTS = 512
_PAIR_BATCH_SIZE = 2**20

# A vantage point and a radius.
Split = tuple[np.uint64, int]


def partition_points(
    split: Split, points: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split points into overlapping inner and outer partitions."""
    vantage, radius = split
    distances = np.bitwise_count(points ^ vantage)
    return points[distances <= radius + max_distance], points[distances > radius]


def choose_split(points: np.ndarray, max_distance: int) -> Split | None:
    """Return the split of sorted points that minimizes pairwise comparisons, or None if no split helps.

    Candidate vantage points include both input points and distant points, which split dense clusters better.
    """
    sample = points[:: max(1, len(points) // 512)]
    seed_points = sample[:: max(1, len(sample) // 8)]
    candidates = np.concatenate(
        [seed_points, mix64(seed_points + np.uint64(len(points)))]
    )
    distances = (
        np.bitwise_count(candidates[:, None] ^ sample)
        + 65 * np.arange(len(candidates))[:, None]
    )
    distance_cdf = np.bincount(
        distances.ravel(), minlength=65 * len(candidates)
    ).reshape(-1, 65).cumsum(axis=1) / len(sample)
    costs = (
        distance_cdf[:, np.minimum(np.arange(65) + max_distance, 64)] ** 2
        + (1 - distance_cdf) ** 2
    )
    best_index, radius = np.unravel_index(costs.argmin(), costs.shape)
    return (
        (candidates[best_index], int(radius))
        if costs[best_index, radius] < 0.97
        else None
    )


def fit_shards(
    sample: np.ndarray, max_distance: int, leaf_size: int, max_splits: int
) -> dict[int, Split]:
    """Build the top levels of the tree breadth-first. Node n has children 2n and 2n + 1; leaf nodes are shards."""
    splits, level = {}, {1: np.sort(sample)}
    while level and len(splits) + len(level) <= max_splits:
        next_level = {}
        for node, points in level.items():
            if (
                len(points) > leaf_size
                and node < 2**62
                and (split := choose_split(points, max_distance))
            ):
                splits[node] = split
                next_level[2 * node], next_level[2 * node + 1] = partition_points(
                    split, points, max_distance
                )
        level = next_level
    return splits


def route_to_shards(
    points: np.ndarray, splits: dict[int, Split], max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with its points. Points near a boundary are replicated to multiple shards."""
    stack = [(1, points)]
    while stack:
        node, node_points = stack.pop()
        if node not in splits:
            yield node, node_points
        else:
            children = enumerate(
                partition_points(splits[node], node_points, max_distance),
                start=2 * node,
            )
            stack.extend(
                (child, child_points)
                for child, child_points in children
                if len(child_points)
            )


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair within ``max_distance`` at least once, in batches. Points must be sorted and distinct."""
    stack = [points]
    while stack:
        node_points = stack.pop()
        if len(node_points) > _LEAF_POINTS and (
            split := choose_split(node_points, max_distance)
        ):
            stack.extend(partition_points(split, node_points, max_distance))
            continue
        step = _PAIR_BATCH_SIZE // (len(node_points) + 1) + 1
        for start in range(0, len(node_points), step):
            rows, columns = np.nonzero(
                np.bitwise_count(
                    node_points[start : start + step, None] ^ node_points[start:]
                )
                <= max_distance
            )
            if (above_diagonal := columns > rows).any():
                yield node_points[start + rows[above_diagonal]], node_points[
                    start + columns[above_diagonal]
                ]


def find_component_roots(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Map each point to the minimum of its connected component using union-find. Points must be sorted and distinct."""
    parents = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        roots = parents[nodes]
        while not np.array_equal(ancestors := parents[roots], roots):
            parents[nodes] = roots = ancestors
        return roots

    for pairs in find_close_pairs(points, max_distance):
        left, right = np.searchsorted(points, pairs)
        while len(left):
            left, right = find_roots(left), find_roots(right)
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            left, right = left[left != right], right[left != right]
    return points[find_roots(np.arange(len(points)))]
