"""Tree table schema and tree traversal, shared by forests and boosted models."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pergola.runtime import new_scratch_path

# Larger depths are capped at this value.
MAX_DEPTH = 30

# Values at or below a node's threshold go left; leaves have feature -1. The node where a row ends up adds its
# score to the class `target`.
NODE_SCHEMA = (
    "feature array<int>, threshold array<double>, left array<int>, right array<int>,"
    " target array<int>, score array<float>"
)

# A tree belongs to the training set `cell`, to all ensemble sizes from `stage` onwards and to the listed `depths`.
TREE_SCHEMA = f"cell int, stage int, depths array<int>, {NODE_SCHEMA}"

# Filtering out vectors that have reached a leaf costs about as much as a traversal step, so do it every few steps.
_STEPS_PER_PASS = 3


class Tree(NamedTuple):
    """The nodes of one tree as parallel arrays, with the root at index 0."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    target: np.ndarray
    score: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, row_idx: int) -> Tree:
        return cls(*(table[name][row_idx].values.to_numpy() for name in cls._fields))


class TreeRouter:
    """Routes feature vectors through one or more trees."""

    def __init__(
        self,
        feature: np.ndarray,
        threshold: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ):
        self._is_inner = feature >= 0
        self._threshold = threshold
        node_idx = np.arange(len(feature))
        self._feature = np.maximum(feature, 0).astype(np.intp)
        self._next = np.column_stack(
            [np.where(self._is_inner, child, node_idx) for child in (left, right)]
        ).ravel()

    def descend(
        self,
        matrix: np.ndarray,
        start_node: int | np.ndarray,
        max_steps: int = MAX_DEPTH,
    ) -> np.ndarray:
        """Return the node that each row of ``matrix`` reaches from ``start_node`` in at most ``max_steps`` steps."""
        final_nodes = np.full(len(matrix), start_node, np.intp)
        values = matrix.ravel()
        nodes = final_nodes
        active_idx = np.arange(len(final_nodes))
        for depth in range(0, max_steps, _STEPS_PER_PASS):
            if not len(
                inner_idx := np.flatnonzero(take_unchecked(self._is_inner, nodes))
            ):
                break
            if len(inner_idx) < len(nodes):
                nodes = take_unchecked(nodes, inner_idx)
                active_idx = take_unchecked(active_idx, inner_idx)
            row_offsets = active_idx * matrix.shape[1]
            for _ in range(min(_STEPS_PER_PASS, max_steps - depth)):
                goes_right = take_unchecked(
                    values, row_offsets + take_unchecked(self._feature, nodes)
                ) > take_unchecked(self._threshold, nodes)
                nodes = self._next.take(nodes + nodes + goes_right)
            final_nodes[active_idx] = nodes
        return final_nodes


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be valid. Bounds checks would cost more than the lookup."""
    return values.take(indices, axis=0, mode="wrap")


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to a NumPy matrix with one row per vector."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def materialize_trees(trees_df: DataFrame) -> DataFrame:
    """Materialize trees in the shared scratch directory as Parquet, which is much smaller than a checkpoint."""
    path = new_scratch_path(trees_df.sparkSession, "trees")
    trees_df.write.parquet(path)
    return trees_df.sparkSession.read.schema(trees_df.schema).parquet(path)
