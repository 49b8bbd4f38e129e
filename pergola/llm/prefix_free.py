"""Suffix sorting by prefix-free parsing (Boucher et al., 2019).

Triggers split a text into phrases that overlap by one trigger. Phrase suffixes that end in a complete trigger
are never prefixes of each other. Two suffixes of the text are therefore ordered by the rest of their
phrase (a suffix of the dictionary), with ties broken by the following phrases (a suffix of the parse).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pergola.llm.blocks import (
    sizes_to_offsets,
    flatten_texts,
    concat_ranges,
    segment_ids,
    run_start_mask,
    substrings,
)

_HASH_BASE = 0x9E3779B1

# Width of the suffix sort key, which is packed into the bits below the suffix's current rank.
_KEY_BITS = 43

# Ranks use the remaining bits of a 64-bit word, which limits how many bytes one call can sort.
MAX_SORTED_BYTES = 2 ** (64 - _KEY_BITS) - 1


@dataclass(frozen=True)
class PrefixFreeParser:
    """Selects triggers and sorts suffixes to find repeated substrings of ``depth`` bytes.

    A window is a trigger if its first or last k-gram has the minimum rolling hash in the window. This depends
    only on the window, as prefix-free parsing requires. Unlike a hash-modulo test, it also bounds the
    phrase length: in any text, every span of ``depth`` bytes contains a complete trigger.
    """

    depth: int

    @property
    def hashed_bytes(self) -> int:
        return 8 if self.depth >= 32 else 1

    @property
    def max_gap(self) -> int:
        """The maximum distance between consecutive triggers; the typical distance is half of this."""
        return (self.depth + 1 - self.hashed_bytes) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.max_gap + self.hashed_bytes

    def triggers(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the offset in ``data`` of every trigger that lies within a single text."""
        hashes = (data + np.uint32(1)) * np.uint32(_HASH_BASE)
        width = 1
        while width < self.hashed_bytes:
            hashes = (
                hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32))
                + hashes[width:]
            )
            width *= 2
        window_min, width = hashes, 1
        while width <= self.max_gap:
            step = min(width, self.max_gap + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        offsets = np.flatnonzero(
            (hashes[: len(window_min)] == window_min)
            | (hashes[self.max_gap :] == window_min)
        )
        rows = np.searchsorted(bounds, offsets, "right") - 1
        in_bounds = offsets + self.trigger_bytes <= bounds[rows + 1]
        return rows[in_bounds], offsets[in_bounds]

    def suffix_order(
        self, excerpts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the suffixes that start at or before the first trigger of each excerpt.

        Returns, in sorted order, each suffix's excerpt index and offset, and whether its first ``depth`` bytes
        match those of the previous suffix.
        """
        data, bounds = flatten_texts(excerpts)
        rows, triggers = self.triggers(data, bounds)
        parse_starts = np.flatnonzero(run_start_mask(rows))
        n_suffixes = triggers[parse_starts] - bounds[:-1] + 1

        # Build the dictionary from each excerpt's first phrase and the phrase that starts at each trigger.
        parse_ends = np.append(parse_starts[1:], len(triggers))
        phrase_ends = np.roll(triggers, -1) + self.trigger_bytes
        phrase_ends[parse_ends - 1] = bounds[1:]
        starts = np.concatenate([bounds[:-1], triggers])
        ends = np.concatenate(
            [triggers[parse_starts] + self.trigger_bytes, phrase_ends]
        )
        phrases = substrings(data, starts, ends).dictionary_encode()
        first_phrase_ids, parse = np.split(
            pc.rank(phrases.dictionary).to_numpy()[phrases.indices.to_numpy()],
            [len(parse_starts)],
        )

        dict_ranks = _dictionary_ranks(
            data, bounds[:-1], first_phrase_ids, n_suffixes, self.trigger_bytes
        )
        parse_ranks = _suffix_ranks(
            parse_starts,
            parse_ends,
            1,
            lambda positions, remaining: np.where(
                remaining, parse.take(positions, mode="clip"), 0
            ),
        )

        excerpt_ids = segment_ids(n_suffixes)
        offsets = concat_ranges(np.zeros_like(n_suffixes), n_suffixes)
        order = np.argsort(dict_ranks * len(parse_starts) + parse_ranks[excerpt_ids])
        excerpt_ids = excerpt_ids[order]
        offsets = offsets[order]
        dict_ranks = dict_ranks[order]

        # Neighbours with different dictionary ranks differ within ``depth`` bytes; only ties need the parse's LCP.
        tied = np.flatnonzero(dict_ranks[1:] == dict_ranks[:-1]) + 1
        query_lcp = _build_lcp_lookup(
            data, triggers[parse_starts], bounds[1:], parse_ranks, self.depth
        )
        bytes_to_trigger = n_suffixes[excerpt_ids[tied]] - 1 - offsets[tied]
        matches_previous = np.zeros(len(order), bool)
        matches_previous[tied] = (
            bytes_to_trigger + query_lcp(excerpt_ids[tied - 1], excerpt_ids[tied])
            >= self.depth
        )
        return excerpt_ids, offsets, matches_previous


def _dictionary_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    phrase_ids: np.ndarray,
    n_suffixes: np.ndarray,
    trigger_bytes: int,
) -> np.ndarray:
    """Rank every phrase suffix that contains the closing trigger. Each distinct phrase is sorted only once."""
    _, first_indices, inverse = np.unique(
        phrase_ids, return_index=True, return_inverse=True
    )
    sizes = n_suffixes[first_indices]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, ">u8", padded, strides=1)

    def pack_sort_key(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        padding_bits = np.uint64(8) * (np.uint64(5) - remaining)
        return (
            uint64_windows[positions]
            >> (np.uint64(24) + padding_bits)
            << (np.uint64(3) + padding_bits)
            | remaining
        )

    ends = np.repeat(starts[first_indices] + sizes - 1 + trigger_bytes, sizes)
    ranks = _suffix_ranks(
        concat_ranges(starts[first_indices], sizes), ends, 5, pack_sort_key
    )
    return ranks[concat_ranges(sizes_to_offsets(sizes)[inverse], n_suffixes)]


def _suffix_ranks(
    starts: np.ndarray,
    ends: np.ndarray,
    step: int,
    key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the inverse suffix array: for each suffix, the number of smaller suffixes.

    Ties are resolved ``step`` symbols at a time. ``key_fn`` receives positions and the number of
    symbols remaining at each, capped at ``step``.
    """
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        positions = starts[tied] + depth
        prev_ranks = ranks[tied]
        remaining = np.minimum(ends[tied] - positions, step).astype(np.uint64)
        keys = prev_ranks.astype(np.uint64) << np.uint64(_KEY_BITS) | key_fn(
            positions, remaining
        )
        order = np.argsort(keys, kind="stable" if depth > step else "quicksort")
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        indices = np.arange(len(tied))
        ranks[tied] = (
            prev_ranks
            + np.maximum.accumulate(indices * is_run_start)
            - np.maximum.accumulate(indices * run_start_mask(prev_ranks))
        )
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique & (remaining[order] == step)]
        depth = depth + step
    return ranks


def _build_lcp_lookup(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
    depth: int,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a lookup for the longest common prefix (LCP), in bytes, of two distinct suffixes of the parse.

    Each lookup is a range minimum query on the LCP array.
    """
    suffix_array = np.argsort(ranks)
    positions = np.argsort(suffix_array)
    lengths = (ends - starts)[suffix_array]
    prefixes = sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )[starts[suffix_array]]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    lcp = np.minimum(first_mismatch, np.minimum(lengths[1:], lengths[:-1]))

    minima = [lcp]
    for level in range(len(lcp).bit_length() - 1):
        minima.append(np.minimum(minima[-1], np.roll(minima[-1], -(2**level))))
    sparse_table = np.stack(minima)

    def query_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low = np.minimum(positions[left], positions[right])
        high = np.maximum(positions[left], positions[right])
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            sparse_table[level, low], sparse_table[level, high - (1 << level)]
        )

    return query_lcp
