"""Remove passages duplicated from an earlier document, using iterative window doubling.

A window can be a duplicate only if all the shorter windows it contains are. The first pass counts all short
windows. Only the spans where they repeat remain candidates for the next pass, which doubles the window
length. Iteration stops when no candidates remain or the full window length is reached.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.llm.blocks import (
    WordSpans,
    to_utf8_bytes,
    blocks,
    sizes_to_offsets,
    flatten_texts,
    flatten_list_columns,
    is_word_byte,
    to_list_array,
    mix64,
    concat_ranges,
    run_start_mask,
)
from pergola.llm.corpus import DOC_KEY_COLUMNS, Corpus, materialize
from pergola.llm.repeats import (
    SPAN_DTYPE,
    repeated_spans,
    build_occurrences,
    build_spans,
)

# Low estimate of bytes per word, used to size tasks.
_BYTES_PER_WORD = 6

# `text` holds a document's concatenated candidate spans. Span i has sizes[i] words and starts at word
# offset firsts[i] in the original document. Both arrays are null until the text is first filtered.
_STRETCHES = (
    "doc_key long, variant long, text binary, firsts array<int>, sizes array<int>"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word spans and deduplicated ``text``.

    Text is split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive words that
    also occur in a document with a smaller ``doc_id``. Windows are taken from the original input and compared
    by 128-bit digest. The remaining words are joined with single spaces.

    Null text is treated as empty. Passages repeated only within one document are kept. Rows with the same id
    are not deduplicated against each other, and rows with a null id are excluded from matching.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min(first_length, window) < 1:
        raise ValueError("Windows need at least one word.")
    corpus = Corpus.of(documents)
    null_span_columns = (
        F.lit(None).cast("array<int>").alias(name) for name in ("firsts", "sizes")
    )
    candidates_df = corpus.rows.filter("doc_id IS NOT NULL").select(
        *DOC_KEY_COLUMNS, "text", *null_span_columns
    )
    length = min(first_length, window)
    n_bytes = corpus.n_bytes
    while True:
        is_last = length == window
        starts = repeated_spans(
            candidates_df.sortWithinPartitions(*DOC_KEY_COLUMNS),
            partial(_extract_window_occurrences, length=length, checked=is_last),
            n_bytes / _BYTES_PER_WORD,
            screening=not is_last,
            later_only=is_last,
        )
        if is_last or starts.isEmpty():
            break
        candidates_df = materialize(
            _filter_candidate_spans(candidates_df, starts, length, window), "stretches"
        )
        length = min(2 * length, window)
        n_bytes = candidates_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    annotated_df = corpus.joined(starts).select("doc_id", "text", "starts", "ends")
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start int, end int>>, text binary"
    return annotated_df.mapInArrow(
        partial(_remove_repeats_from_batches, window=window), schema
    ).withColumn("text", F.col("text").cast("string"))


def _extract_window_occurrences(
    batches: Iterable[pa.RecordBatch], length: int, checked: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in blocks(batches):
        block = block.filter(
            run_start_mask(*(block[name].to_numpy() for name in DOC_KEY_COLUMNS))
        )
        data, offsets = flatten_texts(block["text"])
        words = WordSpans(data, offsets, is_word_byte(data))
        vocab_digests = b"".join(
            map(xxhash.xxh3_128_digest, words.vocabulary.to_pylist())
        )
        lanes = np.frombuffer(vocab_digests, np.uint64).reshape(-1, 2).T[: 1 + checked]

        rows, span_starts, sizes = _get_candidate_spans(block, np.diff(words.bounds))
        n_windows = np.maximum(sizes - length + 1, 0)
        window_starts = concat_ranges(sizes_to_offsets(sizes)[:-1], n_windows)
        spans = build_spans(
            block, np.repeat(rows, n_windows), concat_ranges(span_starts, n_windows)
        )
        digests = (
            _window_digests(lane[words.codes], length)[window_starts] for lane in lanes
        )
        yield build_occurrences(spans, *digests), np.empty(0, SPAN_DTYPE)


def _window_digests(digests: np.ndarray, length: int) -> np.ndarray:
    """Compute sliding-window digests from word digests by repeatedly combining pairs of shorter windows."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        digests = mix64(mix64(digests[:-step]) + digests[step:])
        current_length += step
    return digests


def _get_candidate_spans(
    block: pa.RecordBatch, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate span's row index, word offset and size. ``n_words`` is the word count of each text."""
    if block["sizes"].null_count:
        return np.arange(block.num_rows), np.zeros(block.num_rows, np.int64), n_words
    return flatten_list_columns(block["firsts"], block["sizes"])


def _filter_candidate_spans(
    candidates_df: DataFrame, starts: DataFrame, length: int, window: int
) -> DataFrame:
    """Keep spans of at least ``window`` words in which every window of ``length`` words is a duplicate."""

    def extract_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words_by_row = [text.split() for text in to_utf8_bytes(block["text"])]
            words = list(chain.from_iterable(words_by_row))
            old_rows, old_starts, old_sizes = _get_candidate_spans(
                block, np.array([len(row_words) for row_words in words_by_row])
            )
            rows, span_starts, ends = flatten_list_columns(
                block["starts"], block["ends"]
            )
            sizes, offsets = ends - span_starts + length - 1, sizes_to_offsets(
                np.bincount(rows)
            )

            parent_indices = (
                np.searchsorted(
                    (old_rows << 32) + old_starts, (rows << 32) + span_starts, "right"
                )
                - 1
            )
            positions = (
                sizes_to_offsets(old_sizes)[parent_indices]
                + span_starts
                - old_starts[parent_indices]
            )
            span_texts = [
                b" ".join(words[position : position + size])
                for position, size in zip(positions, sizes)
            ]
            texts = pa.array(
                [b" ".join(span_texts[start:end]) for start, end in pairwise(offsets)],
                pa.binary(),
            )
            span_columns = {
                "firsts": to_list_array(span_starts.astype(np.int32), offsets),
                "sizes": to_list_array(sizes.astype(np.int32), offsets),
            }
            yield pa.record_batch(
                {
                    **{name: block[name] for name in DOC_KEY_COLUMNS},
                    "text": texts,
                    **span_columns,
                }
            )

    runs = F.filter(
        F.arrays_zip("starts", "ends"),
        lambda run: run.ends - run.starts > window - length,
    )
    long_runs_df = (
        starts.withColumn("runs", runs)
        .filter(F.size("runs") > 0)
        .select(*DOC_KEY_COLUMNS, "runs.starts", "runs.ends")
    )
    return candidates_df.join(long_runs_df.hint("merge"), DOC_KEY_COLUMNS).mapInArrow(
        extract_spans, _STRETCHES
    )


def _remove_repeats_from_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    schema = pa.schema(
        {
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed": pa.list_(span_type),
            "text": pa.binary(),
        }
    )
    for block in blocks(batches):
        rows = zip(
            to_utf8_bytes(block["text"]),
            block["starts"].to_pylist(),
            block["ends"].to_pylist(),
        )
        results = [
            _remove_word_spans(text.split(), starts or [], ends or [], window)
            for text, starts, ends in rows
        ]
        yield pa.RecordBatch.from_pylist(results, schema).add_column(
            0, "doc_id", block["doc_id"]
        )


def _remove_word_spans(
    words: list[bytes], starts: list[int], ends: list[int], window: int
) -> dict:
    """Remove every window that starts within the given spans."""
    removed_spans, kept_words, cursor = [], [], 0
    for start, end in zip(starts, ends):
        if not removed_spans or start > cursor:
            kept_words += words[cursor:start]
            removed_spans.append({"start": start})
        cursor = removed_spans[-1]["end"] = end + window - 1
    kept_words += words[cursor:]
    return {
        "n_words": len(words),
        "n_removed": len(words) - len(kept_words),
        "removed": removed_spans,
        "text": b" ".join(kept_words),
    }
