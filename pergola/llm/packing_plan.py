"""Plan sequence packing from a length histogram using linear grouping (de la Vega and Lueker, 1981).

Pieces are identified only by their rank, longest first, and identical sequences are processed as runs.
The running time and plan size therefore scale with the capacity, not the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Column generation stops within this relative gap of the lower bound, or after this many rounds.
_TOLERANCE, _MAX_ROUNDS = 2e-4, 300


class Run(NamedTuple):
    """Assigns ``n_pieces`` consecutive ranks to consecutive sequences, ``per_sequence`` each, from ``first_offset``."""

    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(
    length_counts: Mapping[int, int],
    capacity: int,
    n_groups: int,
    small_fraction: float,
) -> list[Run]:
    """Assign all pieces to sequences, given counts by length. Pieces up to ``small_fraction`` of capacity are small.

    1. Split the large pieces into ``n_groups`` groups of equal cardinality and round up to each group's maximum length.
    2. Solve a linear program for how often to use each configuration of the rounded sizes.
    3. Replace the rounded pieces with the actual ones, which frees some capacity.
    4. Place the small pieces, and large ones left over after rounding the solution down, by best-fit decreasing.
    """
    packer = _SequencePacker(length_counts, capacity)
    # A full-length piece fills a sequence by itself; rounding others up to it would only waste capacity.
    large_start = length_counts.get(capacity, 0)
    large_end = max(
        large_start,
        sum(
            count
            for length, count in length_counts.items()
            if length > small_fraction * capacity
        ),
    )
    group_bounds = sorted(
        {
            large_start + (large_end - large_start) * group // n_groups
            for group in range(n_groups + 1)
        }
    )
    unplaced: dict[int, range] = {}
    for start, stop in pairwise(group_bounds):
        size = packer.length_of(start)
        unplaced[size] = range(
            unplaced[size].start if size in unplaced else start, stop
        )

    sizes = np.array(list(unplaced), np.int64)
    for configuration, n_uses in _generate_configurations(
        sizes, np.array([len(ranks) for ranks in unplaced.values()]), capacity
    ):
        slots = []
        for size in np.repeat(sizes, configuration).tolist():
            slots.append(unplaced[size][:n_uses])
            unplaced[size] = unplaced[size][n_uses:]
        packer.substitute(slots)
    for ranks in [
        range(large_start),
        *unplaced.values(),
        range(large_end, sum(length_counts.values())),
    ]:
        packer.best_fit(ranks)
    return sorted(packer.runs)


class _SequencePacker:
    """Packing state. ``_open`` lists (free space, first sequence, count) for each run of equally full sequences."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self._lengths = sorted(length_counts, reverse=True)
        self._ends = list(accumulate(length_counts[length] for length in self._lengths))
        self._capacity, self._n_sequences = capacity, 0
        self._open: list[tuple[int, int, int]] = []
        self.runs: list[Run] = []

    def length_of(self, rank: int) -> int:
        return self._lengths[bisect_right(self._ends, rank)]

    def substitute(self, slots: list[range]) -> None:
        """Open new sequences that each take one piece from every range of ranks in ``slots``."""
        while slots := [ranks for ranks in slots if ranks]:
            n_sequences, offset = min(self._n_alike(ranks) for ranks in slots), 0
            for ranks in slots:
                self.runs.append(
                    Run(ranks.start, n_sequences, self._n_sequences, 1, offset)
                )
                offset += self.length_of(ranks.start)
            self._keep(self._capacity - offset, self._n_sequences, n_sequences)
            self._n_sequences += n_sequences
            slots = [ranks[n_sequences:] for ranks in slots]

    def best_fit(self, ranks: range) -> None:
        """Put each piece into the fullest sequence that has room for it, or else into a new one."""
        while ranks:
            length = self.length_of(ranks.start)
            n_pending = self._n_alike(ranks)
            index = bisect_left(self._open, (length,))
            if index == len(self._open):
                n_sequences = -(-n_pending // (self._capacity // length))
                self._keep(self._capacity, self._n_sequences, n_sequences)
                self._n_sequences += n_sequences
            free_space, first_sequence, n_sequences = self._open.pop(index)
            per_sequence = min(free_space // length, n_pending)
            n_used = min(n_sequences, n_pending // per_sequence)
            self.runs.append(
                Run(
                    ranks.start,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    self._capacity - free_space,
                )
            )
            self._keep(free_space - per_sequence * length, first_sequence, n_used)
            self._keep(free_space, first_sequence + n_used, n_sequences - n_used)
            ranks = ranks[n_used * per_sequence :]

    def _n_alike(self, ranks: range) -> int:
        """Count the leading ranks whose pieces have the same length."""
        return (
            min(ranks.stop, self._ends[bisect_right(self._ends, ranks.start)])
            - ranks.start
        )

    def _keep(self, free_space: int, first_sequence: int, n_sequences: int) -> None:
        if free_space and n_sequences:
            insort(self._open, (free_space, first_sequence, n_sequences))


def _generate_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield configurations (pieces per size) and their usage counts, rounded down, using column generation.

    The simplex basis holds one configuration per size. Its dual prices give the cost of a piece of each size,
    and any configuration whose total price exceeds one sequence improves the solution.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    # Groups of equal cardinality tie in every ratio test; perturb the demands to avoid stalling on degenerate pivots.
    demands = demands + np.random.default_rng(0).uniform(1e-3, 2e-3, len(sizes))
    usage, prices, lower_bound = (
        basis_inverse @ demands,
        basis_inverse.sum(axis=0),
        sizes @ demands / capacity,
    )
    for _ in range(_MAX_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (candidates @ prices).max())
        if usage.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        for _ in candidates:
            entering = candidates[(candidates @ prices).argmax()]
            if (gain := entering @ prices - 1) < 1e-9:
                break
            direction = basis_inverse @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (usage[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step_size = usage[leaving] / direction[leaving]
            direction[leaving] -= 1
            basis_inverse -= np.outer(direction, pivot_row)
            usage, prices, basis[leaving] = (
                usage - step_size * direction,
                prices - gain * pivot_row,
                entering,
            )
    yield from (
        (configuration, int(n_uses))
        for configuration, n_uses in zip(basis, usage)
        if n_uses >= 1
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-priced configuration containing it, by solving an unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    best_choice = np.zeros(capacity + 1, np.int64)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value[remaining] + np.maximum(prices, 0), -1
        )
        best_value[capacities], best_choice[capacities] = values.max(
            axis=1
        ), values.argmax(axis=1)
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_value[capacities] > 0)):
        chosen = best_choice[capacities[active]]
        configurations[active, chosen] += prices[chosen] > 0
        capacities[active] -= sizes[chosen]
    return configurations
