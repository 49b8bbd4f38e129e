"""Find repeated spans across the corpus by matching their digests.

An occurrence is a digest paired with the document span it represents. There can be one per word, too
many for a Spark row each, so they are shuffled in compressed batches: first partitioned by digest,
then, if repeated, by document. Each text block is deduplicated on the map side and emits one
representative per digest, so even the most common digest does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pergola.llm.blocks import to_list_array, run_start_mask
from pergola.llm.corpus import materialize
from pergola.llm.parcels import PARCELS, BatchedShuffle

SPAN_DTYPE = np.dtype(
    [("doc_key", "i8"), ("variant", "i8"), ("start", "i4"), ("length", "i4")]
)
OCCURRENCE_DTYPE = np.dtype([("span", SPAN_DTYPE), ("digest", "u8"), ("check", "u8")])

_REPEAT_SPANS_SCHEMA = "doc_key long, variant long, starts array<int>, ends array<int>"

# Maps a task's batches to pairs of (occurrences, spans already known to repeat).
OccurrenceExtractor = Callable[
    [Iterable[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]
]


def build_spans(
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int = 1,
) -> np.ndarray:
    """Build span records for the documents at the given ``rows`` of a block."""
    spans = np.empty(len(rows), SPAN_DTYPE)
    spans["doc_key"], spans["variant"] = (
        block["doc_key"].to_numpy()[rows],
        block["variant"].to_numpy()[rows],
    )
    spans["start"], spans["length"] = starts, lengths
    return spans


def build_occurrences(
    spans: np.ndarray, digests: np.ndarray, checks: np.ndarray | int = 0
) -> np.ndarray:
    """Build occurrence records. Two occurrences match if both ``digest`` and ``check`` are equal."""
    occurrences = np.empty(len(spans), OCCURRENCE_DTYPE)
    occurrences["span"], occurrences["digest"], occurrences["check"] = (
        spans,
        digests,
        checks,
    )
    return occurrences


def repeated_spans(
    rows: DataFrame,
    sight: OccurrenceExtractor,
    n_sightings: float,
    screening: bool = False,
    later_only: bool = False,
) -> DataFrame:
    """Return, per (``doc_key``, ``variant``), the ``starts`` and ``ends`` of the merged spans whose digest repeats.

    ``sight`` extracts the occurrences, and ``n_sightings`` is their estimated count, used to size the tasks.
    With ``screening``, digests are truncated, which may give a few false positives but no false negatives.
    With ``later_only``, a span counts only if its digest also occurs under a smaller ``doc_key``. The partitions
    of ``rows`` must be deterministically ordered so that a retried task produces the same shuffle output.
    """
    shuffle = BatchedShuffle.sized(
        rows.sparkSession, n_sightings, (OCCURRENCE_DTYPE, SPAN_DTYPE), _partition_key
    )
    # For screening, 32 bits are enough to distinguish digests within one logical partition.
    dropped_bits = 32 - shuffle.n_owners.bit_length() if screening else 0

    def emit_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Different sender ids route blocks through different intermediate partitions, which spreads the load.
        for sender_id, (occurrences, known_repeats) in enumerate(
            sight(batches), start=TaskContext.get().partitionId() * 101
        ):
            occurrences["digest"] >>= dropped_bits
            repeats, representatives = _match_occurrences(occurrences, later_only)
            yield shuffle.pack(representatives, sender_id)
            yield shuffle.pack(
                merge_spans(_concat_records(known_repeats, repeats)), sender_id
            )

    def find_repeats(
        partition_id: int, chunks: Iterable[Sequence[np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        representatives = np.empty(0, OCCURRENCE_DTYPE)
        for occurrences, known_repeats in chunks:
            repeats, representatives = _match_occurrences(
                _concat_records(representatives, occurrences), later_only
            )
            yield shuffle.pack(
                merge_spans(_concat_records(known_repeats, repeats)), partition_id
            )

    def aggregate_spans(
        partition_id: int, chunks: Iterable[Sequence[np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        spans = np.empty(0, SPAN_DTYPE)
        for _, repeats in chunks:
            spans = merge_spans(_concat_records(spans, repeats))
        group_starts = np.flatnonzero(
            run_start_mask(spans["doc_key"], spans["variant"])
        )
        bounds = np.append(group_starts, len(spans))
        yield pa.record_batch(
            {
                "doc_key": spans["doc_key"][group_starts],
                "variant": spans["variant"][group_starts],
                "starts": to_list_array(spans["start"], bounds),
                "ends": to_list_array(spans["start"] + spans["length"], bounds),
            }
        )

    repeats_df = shuffle.deliver(
        rows.mapInArrow(emit_occurrences, PARCELS), find_repeats, PARCELS
    )
    return materialize(
        shuffle.deliver(repeats_df, aggregate_spans, _REPEAT_SPANS_SCHEMA), "repeats"
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort the spans and merge adjacent or overlapping ones within each document."""
    if not len(spans):
        return spans
    # Spans arrive in runs from the same document, so only the runs need to be ranked.
    is_run_start = run_start_mask(spans["doc_key"], spans["variant"])
    run_heads = spans.take(np.flatnonzero(is_run_start))
    doc_order = np.lexsort((run_heads["variant"], run_heads["doc_key"]))
    doc_ranks = np.empty(len(run_heads), np.int64)
    doc_ranks[doc_order] = np.cumsum(
        run_start_mask(run_heads["doc_key"][doc_order], run_heads["variant"][doc_order])
    )

    starts = (doc_ranks[np.cumsum(is_run_start) - 1] << 32) + spans["start"]
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(starts + spans["length"][order])
    group_starts = np.flatnonzero(np.concatenate(([True], starts[1:] > max_ends[:-1])))
    merged = spans.take(order[group_starts])
    merged["length"] = (
        max_ends[np.append(group_starts[1:], len(spans)) - 1] - starts[group_starts]
    )
    return merged


def _match_occurrences(
    occurrences: np.ndarray, later_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the repeated spans among these occurrences, and the representatives needed for further matching."""
    order = np.argsort(occurrences["digest"])
    digests = occurrences["digest"][order]
    checks = occurrences["check"][order]
    if np.any((digests[1:] == digests[:-1]) & (checks[1:] != checks[:-1])):
        order = np.lexsort((occurrences["check"], occurrences["digest"]))
        checks = occurrences["check"][order]
    is_group_start = run_start_mask(digests, checks)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1

    is_repeated = np.empty(len(order), bool)
    if later_only:
        doc_keys = occurrences["span"]["doc_key"][order]
        is_repeated[order] = (
            doc_keys > np.minimum.reduceat(doc_keys, group_starts)[group_ids]
        )
        is_representative = ~is_repeated
    else:
        is_repeated[order] = np.diff(group_starts, append=len(order))[group_ids] > 1
        is_representative = ~is_repeated
        is_representative[np.minimum.reduceat(order, group_starts)] = True
    return occurrences.take(np.flatnonzero(is_repeated))["span"], occurrences.take(
        np.flatnonzero(is_representative)
    )


def _partition_key(records: np.ndarray) -> np.ndarray:
    """Return the shuffle key: occurrences are partitioned by digest, and spans by document."""
    return (
        records["digest"]
        if records.dtype == OCCURRENCE_DTYPE
        else (records["doc_key"] ^ records["variant"]).view(np.uint64)
    )


def _concat_records(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is many times faster than copying field by field."""
    raw_dtype = f"V{left.dtype.itemsize}"
    return np.concatenate([left.view(raw_dtype), right.view(raw_dtype)]).view(
        left.dtype
    )
