"""Remove long duplicate byte strings, using prefix-free parsing to sort suffixes.

1. Parse every text. Suffixes with a common prefix of the minimum repeat length end their phrase with the same
   trigger, so counting triggers filters out phrases that cannot start a duplicate.
2. Partition the candidate phrases, with their trailing context, by trigger. Each task builds the dictionary
   and parse for its partition, sorts the suffixes of both and combines them into corpus suffix order, where
   duplicates are adjacent.
3. Split skewed triggers (those with many distinct contexts) across buckets that are sorted separately. Each
   bucket emits 128-bit digests of its distinct strings, and a second count finds duplicates across buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.llm.blocks import (
    to_utf8_bytes,
    blocks,
    flatten_texts,
    flatten_list_columns,
    mix64,
    run_start_mask,
    substrings,
)
from pergola.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    restore_source_columns,
    estimate_num_partitions,
)
from pergola.llm.prefix_free import MAX_SORTED_BYTES, PrefixFreeParser
from pergola.llm.repeats import (
    SPAN_DTYPE,
    repeated_spans,
    build_occurrences,
    build_spans,
)

MAX_REPEAT_BYTES = 2**16

# A trigger with more distinct contexts than this in one block is treated as skewed and split across buckets.
_CROWD = 4

_CORPUS_BYTES_PER_TASK = 32 * 2**20
_EXCERPT_BYTES_AT_ONCE = 12 * 2**20

# An excerpt covers n_suffixes suffixes from byte offset `start` of a document. Among identical excerpts, one
# representative keeps its text and the rest have null text. `copied` flags duplicates; `parted` flags skewed triggers.
_EXCERPTS = "bucket long, doc_key long, variant long, start int, n_suffixes int, text binary, copied boolean, parted boolean"
_RESULT = "n_bytes long, n_removed long, removed array<struct<start int, end int>>, kept_bytes binary, text string"


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` spans, ``kept_bytes`` and ``text``.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs elsewhere, in
    the same document or another. All occurrences are removed, and ``removed`` lists the maximal removed spans.
    ``text`` is ``kept_bytes`` decoded, dropping any partial characters at span boundaries.

    Null text is treated as empty. Ids do not affect matching, so duplicate rows match like any other copies.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _deduplicate_corpus(Corpus.of(documents), min_bytes).select(
        "doc_id", "result.*"
    )


def strip_repeated_bytes(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return the rows with deduplicated ``text`` and updated ``n_chars``, dropping those whose text is fully removed."""
    cleaned_df = _deduplicate_corpus(Corpus.of(documents), min_bytes).filter(
        "result.n_removed = 0 OR result.text <> ''"
    )
    text = F.when(F.col("result.n_removed") > 0, F.col("result.text"))
    return restore_source_columns(
        cleaned_df, documents, text=text, n_chars=F.length(text)
    )


def _deduplicate_corpus(corpus: Corpus, min_bytes: int) -> DataFrame:
    if not 2 <= min_bytes <= MAX_REPEAT_BYTES:
        raise ValueError(f"min_bytes must be from 2 to {MAX_REPEAT_BYTES}.")
    parser = PrefixFreeParser(min_bytes)
    n_triggers = 2 * corpus.n_bytes / parser.max_gap
    texts_df = corpus.rows.select(*DOC_KEY_COLUMNS, "text").sortWithinPartitions(
        *DOC_KEY_COLUMNS
    )
    candidates_df = repeated_spans(
        texts_df,
        partial(_extract_trigger_occurrences, parser=parser),
        n_triggers,
        screening=True,
    )

    excerpts_df = (
        corpus.joined(candidates_df, "inner")
        .select(*DOC_KEY_COLUMNS, "text", "starts", "ends")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(partial(_extract_excerpts, parser=parser), _EXCERPTS)
        .repartition(
            estimate_num_partitions(
                texts_df.sparkSession, corpus.n_bytes, _CORPUS_BYTES_PER_TASK
            ),
            "bucket",
        )
        .sortWithinPartitions(
            "bucket", *DOC_KEY_COLUMNS, "start", "copied", "parted", F.isnull("text")
        )
    )
    repeats_df = repeated_spans(
        excerpts_df, partial(_find_excerpt_repeats, parser=parser), n_triggers
    )

    def remove_repeats(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        text_blocks = blocks(
            [pa.record_batch({"text": texts, "starts": starts, "ends": ends})]
        )
        return pa.concat_arrays(
            [_remove_repeats_from_block(block, min_bytes) for block in text_blocks]
        )

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    result = F.arrow_udf(remove_repeats, _RESULT).asNondeterministic()(
        "text", "starts", "ends"
    )
    return corpus.joined(repeats_df).withColumn("result", result)


class _Phrases:
    """Phrase boundaries in a block. Trigger i ends the phrase for suffixes from ``firsts[i]`` to ``triggers[i]``."""

    def __init__(self, block: pa.RecordBatch, parser: PrefixFreeParser):
        self.data, self.bounds = flatten_texts(block["text"])
        self.rows, self.triggers = parser.triggers(self.data, self.bounds)
        self.firsts = np.where(
            run_start_mask(self.rows),
            self.bounds[self.rows],
            np.roll(self.triggers, 1) + 1,
        )
        self.spans = build_spans(
            block,
            self.rows,
            self.firsts - self.bounds[self.rows],
            self.triggers - self.firsts + 1,
        )


def _hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return 128-bit digests of the ``length``-byte substrings at ``starts``, as two rows of 64-bit halves."""
    buffer, digests = data.tobytes(), bytearray()
    for start in starts.tolist():
        digests += xxhash.xxh3_128_digest(buffer[start : start + length])
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T


def _extract_trigger_occurrences(
    batches: Iterable[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in blocks(batches):
        phrases = _Phrases(block, parser)
        digests = _hash_substrings(
            phrases.data, phrases.triggers, parser.trigger_bytes
        )[0]
        yield build_occurrences(phrases.spans, digests), np.empty(0, SPAN_DTYPE)


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    """Extract each repeated trigger's text, from its phrase start to ``depth`` bytes past the trigger start."""
    # Limit the batch size, since every byte can be a trigger in periodic text.
    batch_size = _EXCERPT_BYTES_AT_ONCE // parser.depth
    for block in blocks(batches):
        phrases = _Phrases(block, parser)
        rows, starts, ends = flatten_list_columns(block["starts"], block["ends"])
        span_bounds = np.column_stack([starts, ends]) + phrases.bounds[rows, None]
        candidate_indices = np.flatnonzero(
            np.searchsorted(span_bounds.ravel(), phrases.triggers, "right") % 2
        )
        for offset in range(0, len(candidate_indices), batch_size):
            yield _build_excerpt_batch(
                phrases, candidate_indices[offset : offset + batch_size], parser
            )


def _build_excerpt_batch(
    phrases: _Phrases, indices: np.ndarray, parser: PrefixFreeParser
) -> pa.RecordBatch:
    triggers = phrases.triggers[indices]
    spans = phrases.spans.take(indices)
    ends = np.minimum(
        triggers + parser.depth, phrases.bounds[phrases.rows[indices] + 1]
    )
    texts = substrings(phrases.data, phrases.firsts[indices], ends).dictionary_encode()

    codes = texts.indices.to_numpy()
    _, representatives, n_copies = np.unique(
        codes, return_index=True, return_counts=True
    )
    trigger_hashes = _hash_substrings(
        phrases.data, triggers[representatives], parser.trigger_bytes
    )[0]
    unique_triggers = np.unique_all(trigger_hashes)
    is_skewed = unique_triggers.counts[unique_triggers.inverse_indices] > _CROWD
    # Send one excerpt of each skewed trigger to the trigger's own bucket, so that bucket is also flagged as split.
    use_trigger_bucket = ~is_skewed
    use_trigger_bucket[unique_triggers.indices] = True
    buckets = mix64(
        mix64((spans["doc_key"] ^ spans["variant"]).view(np.uint64))
        + triggers.astype(np.uint64)
    )
    buckets[representatives[use_trigger_bucket]] = trigger_hashes[use_trigger_bucket]

    return pa.record_batch(
        {
            "bucket": buckets.view(np.int64),
            **{name: spans[name] for name in (*DOC_KEY_COLUMNS, "start")},
            "n_suffixes": spans["length"],
            "text": texts.dictionary.take(
                pa.array(codes, mask=representatives[codes] != np.arange(len(codes)))
            ),
            "copied": n_copies[codes] > 1,
            "parted": is_skewed[codes],
        }
    )


def _find_excerpt_repeats(
    batches: Iterable[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield occurrences of the distinct strings in split buckets, and start positions of duplicates found locally."""
    for block in blocks(batches, MAX_SORTED_BYTES):
        duplicate_rows = np.flatnonzero(block["copied"])
        duplicate_spans = build_spans(
            block,
            duplicate_rows,
            block["start"].to_numpy()[duplicate_rows],
            block["n_suffixes"].to_numpy()[duplicate_rows],
        )
        yield build_occurrences(
            duplicate_spans[:0], np.empty(0, np.uint64)
        ), duplicate_spans
        block = block.filter(block["text"].is_valid())
        if not block.num_rows:
            continue

        data, offsets = flatten_texts(block["text"])
        rows, suffix_starts, matches_previous = parser.suffix_order(block["text"])
        positions = offsets[rows] + suffix_starts
        buckets = block["bucket"].to_numpy()
        # The first and last buckets may continue in adjacent blocks.
        is_split = np.isin(
            buckets,
            np.append(buckets[np.flatnonzero(block["parted"])], buckets[[0, -1]]),
        )

        group_starts = np.flatnonzero(~matches_previous)
        needs_digest = is_split[rows[group_starts]] & (
            positions[group_starts] + parser.depth <= offsets[rows[group_starts] + 1]
        )
        digest_positions = np.sort(
            np.minimum.reduceat(positions, group_starts)[needs_digest]
        )
        repeat_positions = np.sort(
            positions[matches_previous | np.append(matches_previous[1:], False)]
        )
        occurrences = build_occurrences(
            _to_document_spans(block, offsets, digest_positions),
            *_hash_substrings(data, digest_positions, parser.depth),
        )
        yield occurrences, _to_document_spans(block, offsets, repeat_positions)


def _to_document_spans(
    excerpts: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions in the flattened excerpts to spans in their source documents."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    return build_spans(
        excerpts, rows, excerpts["start"].to_numpy()[rows] + positions - offsets[rows]
    )


def _remove_repeats_from_block(block: pa.RecordBatch, min_bytes: int) -> pa.Array:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    count_fields = {"n_bytes": pa.int64(), "n_removed": pa.int64()}
    result_type = pa.struct(
        {
            **count_fields,
            "removed": pa.list_(span_type),
            "kept_bytes": pa.binary(),
            "text": pa.string(),
        }
    )
    rows = zip(
        to_utf8_bytes(block["text"]),
        block["starts"].to_pylist(),
        block["ends"].to_pylist(),
    )
    return pa.array(
        [
            _remove_byte_spans(text, starts or [], ends or [], min_bytes)
            for text, starts, ends in rows
        ],
        result_type,
    )


def _remove_byte_spans(
    text: bytes, starts: list[int], ends: list[int], min_bytes: int
) -> dict:
    """Remove substrings that start within the given spans, ignoring matching suffixes shorter than ``min_bytes``."""
    removed_spans, kept_chunks, cursor = [], [], 0
    for start, end in zip(starts, ends):
        if start + min_bytes > len(text):
            break
        if not removed_spans or start > cursor:
            kept_chunks.append(text[cursor:start])
            removed_spans.append({"start": start})
        cursor = removed_spans[-1]["end"] = min(end + min_bytes - 1, len(text))
    kept_chunks.append(text[cursor:])
    return {
        "n_bytes": len(text),
        "n_removed": len(text) - sum(map(len, kept_chunks)),
        "removed": removed_spans,
        "kept_bytes": b"".join(kept_chunks),
        "text": "".join(chunk.decode(errors="ignore") for chunk in kept_chunks),
    }
