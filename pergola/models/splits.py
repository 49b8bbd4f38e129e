"""Split finding for boosted trees, based on histograms of gradients and Hessians.

A gradient pair is packed into one complex number, gradient + hessian * 1j. Each feature value has its own bin, and
bins are numbered consecutively across all features.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseHistogram(NamedTuple):
    """Summed gradient pairs (``slopes``) and vector counts (``sizes``), keyed by (node << 32 | bin)."""

    keys: np.ndarray
    slopes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, bins: np.ndarray, grad_pairs: np.ndarray
    ) -> SparseHistogram:
        """Build a partial histogram for a batch of vectors, skipping aggregation if few would share a key."""
        min_node = nodes.min()
        n_bins = int(bins.max()) + 1
        n_nodes = nodes.max() - min_node + 1
        if n_nodes * n_bins > 4 * bins.size:
            return cls(
                (nodes[:, None] << 32 | bins).ravel(),
                np.repeat(grad_pairs, bins.shape[1]),
                np.ones(bins.size, int),
            )
        grad_sums = np.zeros(n_nodes * n_bins, complex)
        counts = np.zeros(n_nodes * n_bins, int)
        offsets = (nodes - min_node) * n_bins
        for feature_bins in bins.T:
            np.add.at(grad_sums, flat_idx := offsets + feature_bins, grad_pairs)
            counts += np.bincount(flat_idx, minlength=len(counts))
        nonempty = np.flatnonzero(counts)
        return cls(
            (nonempty // n_bins + min_node) << 32 | nonempty % n_bins,
            grad_sums[nonempty],
            counts[nonempty],
        )

    @classmethod
    def merged(cls, histograms: Iterable[SparseHistogram]) -> SparseHistogram:
        """Merge partial histograms into one entry per key, in ascending key order."""
        keys, grad_sums, counts = map(np.concatenate, zip(*histograms))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return cls(
            keys[order[starts]],
            np.add.reduceat(grad_sums[order], starts),
            np.add.reduceat(counts[order], starts),
        )


def build_gradient_histogram(
    nodes: np.ndarray,
    bins: np.ndarray,
    grad_pairs: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Sum gradient pairs into a dense node-by-bin histogram, including empty bins."""
    histogram = np.zeros(n_nodes * n_bins, complex)
    offsets = nodes * n_bins
    for feature_bins in bins.T:
        np.add.at(histogram, offsets + feature_bins, grad_pairs)
    return histogram.reshape(n_nodes, n_bins)


class Splits(NamedTuple):
    """Splits in ascending node order. Bins up to ``cut`` go left; ``sides`` holds both children's gradient pairs."""

    node: np.ndarray
    cut: np.ndarray
    sides: np.ndarray


@dataclass(frozen=True)
class SplitCriterion:
    """Selects the highest-gain split, breaking ties by lowest feature ``precedence`` and then by lowest bin."""

    feature_of_bin: np.ndarray
    precedence: np.ndarray
    learning_rate: float
    ridge: float
    min_gain: float

    def step(self, grad_sums: np.ndarray) -> np.ndarray:
        """Compute the value that a leaf adds to the score from its summed gradient pairs."""
        return self.learning_rate * grad_sums.real / (grad_sums.imag + self.ridge)

    def best_of_sums(self, histogram: SparseHistogram) -> tuple[Splits, np.ndarray]:
        """Return each node's best split with a gain above ``min_gain``, and the vector counts of both children."""
        nodes = histogram.keys >> 32
        bins = histogram.keys & 0xFFFFFFFF
        features = self.feature_of_bin[bins]
        starts = np.flatnonzero(np.diff(nodes << 32 | features, prepend=-1))
        lengths = np.diff(starts, append=len(nodes))

        def compute_child_sums(values: np.ndarray) -> np.ndarray:
            left_sums = np.cumsum(values)
            left_sums -= np.repeat(left_sums[starts] - values[starts], lengths)
            return np.column_stack(
                [
                    left_sums,
                    np.repeat(np.add.reduceat(values, starts), lengths) - left_sums,
                ]
            )

        child_sums = compute_child_sums(histogram.slopes)
        gain = self._gain(child_sums[:, 0], child_sums[:, 0] + child_sums[:, 1])
        candidates = np.flatnonzero(gain > self.min_gain)
        candidates = candidates[
            np.lexsort(
                (
                    self.precedence[features[candidates]],
                    -gain[candidates],
                    nodes[candidates],
                )
            )
        ]
        best = candidates[np.diff(nodes[candidates], prepend=-1) != 0]
        return (
            Splits(nodes[best], bins[best], child_sums[best]),
            compute_child_sums(histogram.sizes)[best],
        )

    def best_of_table(self, histogram: np.ndarray) -> Splits:
        """Find the best splits from :func:`build_gradient_histogram` output; faster for low-cardinality features."""
        order = np.argsort(self.precedence[self.feature_of_bin], kind="stable")
        is_last_bin = np.diff(self.feature_of_bin[order], append=-1) != 0
        left_sums = histogram.take(order, axis=1)
        parent_sums = left_sums[:, : is_last_bin.argmax() + 1].sum(
            axis=1, keepdims=True
        )
        left_sums[:, np.flatnonzero(is_last_bin)[:-1] + 1] -= parent_sums
        gain = self._gain(np.cumsum(left_sums, axis=1, out=left_sums), parent_sums)
        best = gain.argmax(axis=1)
        nodes = np.flatnonzero(gain[np.arange(len(best)), best] > self.min_gain)
        best_left_sums = left_sums[nodes, best[nodes]]
        return Splits(
            nodes,
            order[best[nodes]],
            np.column_stack([best_left_sums, parent_sums[nodes, 0] - best_left_sums]),
        )

    def _gain(self, left_sums: np.ndarray, parent_sums: np.ndarray) -> np.ndarray:
        return (
            self._worth(left_sums)
            + self._worth(parent_sums - left_sums)
            - self._worth(parent_sums)
        )

    def _worth(self, grad_sums: np.ndarray) -> np.ndarray:
        return grad_sums.real**2 / (grad_sums.imag + self.ridge)
