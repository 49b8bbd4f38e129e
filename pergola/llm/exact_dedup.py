"""Exact deduplication using per-partition Patricia tries.

1. Each scan task pre-aggregates its duplicates in a trie, so a heavily duplicated text is shuffled only
   once per trie, as a candidate. Its duplicates share that candidate's row id, the ``ticket`` column.
2. Candidates are partitioned by length and content hash. Each reduce task inserts the full byte strings
   into a trie whose terminals track the smallest id.
3. A task that exceeds its memory budget spills entire subtrees to shared storage. Spilled candidates are
   repartitioned and processed again until none remain.
4. Decisions are joined back to the rows on ``ticket``. Skew is bounded by the number of rows in one trie.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pergola.llm.blocks import BLOCK_BYTES, to_utf8_bytes, blocks
from pergola.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    materialize,
    restore_source_columns,
    estimate_num_partitions,
)
from pergola.llm.patricia import TrieEntry, PatriciaTrie, Terminal

MAX_TRIE_BYTES = 64 * 2**20

# Message kinds: an input row (_MEMBER), an unresolved candidate text (_CLAIM) and a candidate's decision (_VERDICT).
_MEMBER, _CLAIM, _VERDICT = range(3)
_MESSAGE_SCHEMA = pa.schema(
    {
        "kind": pa.int32(),
        "ticket": pa.int64(),
        "doc_id": pa.int64(),
        "doc_key": pa.int64(),
        "variant": pa.int64(),
        "leads": pa.bool_(),
        "n_rows": pa.int64(),
        "text": pa.binary(),
        "sha256": pa.binary(),
    }
)


def find_exact_duplicates(
    documents_df: DataFrame, max_trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null is
    treated as empty. Exactly one row per group is marked ``kept``: the one with the smallest ``doc_id``, or
    a single copy if that row is duplicated. Null ids sort last.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    return _flag_duplicates(Corpus.of(documents_df), max_trie_bytes).drop(
        *DOC_KEY_COLUMNS
    )


def drop_exact_duplicates(
    documents_df: DataFrame, max_trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return the unmodified input rows that :func:`find_exact_duplicates` marks as ``kept``."""
    corpus = Corpus.of(documents_df)
    return restore_source_columns(
        corpus.one_row_each(_flag_duplicates(corpus, max_trie_bytes).where("kept")),
        documents_df,
    )


def _flag_duplicates(corpus: Corpus, max_trie_bytes: int) -> DataFrame:
    spark = corpus.rows.sparkSession
    # Sort deterministically so that a retried task produces the same row ids and tries as its first attempt.
    numbered_df = (
        corpus.rows.select("doc_id", *DOC_KEY_COLUMNS, "text")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "variant")
        .withColumn("ticket", F.monotonically_increasing_id())
    )
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    pending_df = numbered_df.mapInArrow(
        lambda batches: _to_record_batches(
            _emit_members_and_candidates(batches, max_trie_bytes // 2)
        ),
        schema,
    )
    resolve = partial(_resolve_candidates, max_bytes=max_trie_bytes)

    iteration_dfs, n_bytes = [], corpus.n_bytes
    for iteration in count():
        content_hash = F.xxhash64(F.lit(iteration), F.octet_length("text"), "text")
        partition_key = F.when(F.col("kind") == _CLAIM, content_hash).otherwise(
            F.xxhash64("ticket", "doc_key")
        )
        partitioned_df = pending_df.repartition(
            estimate_num_partitions(
                spark, n_bytes, max(max_trie_bytes // 2, BLOCK_BYTES)
            ),
            partition_key,
        )
        iteration_dfs.append(
            materialize(
                partitioned_df.mapInArrow(
                    lambda batches: _to_record_batches(resolve(batches)), schema
                ),
                "owners",
            )
        )
        pending_df = iteration_dfs[-1].where(F.col("kind") == _CLAIM)
        n_bytes = pending_df.agg(F.sum(F.octet_length("text"))).first()[0]
        if n_bytes is None:
            break

    decisions_df = reduce(DataFrame.union, iteration_dfs).where(
        F.col("kind") == _VERDICT
    )
    members_df = (
        iteration_dfs[0]
        .where(F.col("kind") == _MEMBER)
        .select("ticket", "doc_id", *DOC_KEY_COLUMNS, "leads")
    )
    group_info_df = decisions_df.selectExpr(
        "ticket", "doc_id AS keep_id", "n_rows AS group_size", "leads AS owns", "sha256"
    )
    return members_df.join(group_info_df.hint("merge"), "ticket").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "leads AND owns AS kept",
        "lower(hex(sha256)) AS text_sha256",
        *DOC_KEY_COLUMNS,
    )


def _normalise_whitespace(text: bytes) -> bytes:
    # Pad with sentinel dots so that split() does not strip leading and trailing whitespace.
    return b" ".join((b"." + text + b".").split())[1:-1]


def _emit_members_and_candidates(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[dict]:
    """Yield a member per row and a candidate per distinct text in each trie. Rows must be sorted by ascending id."""
    trie = PatriciaTrie()
    for block in blocks(batches):
        for row, text in zip(
            block.drop_columns("text").to_pylist(), to_utf8_bytes(block["text"])
        ):
            canonical = trie.insert(
                _normalise_whitespace(text), _message_to_entry(row, 1)
            ).owner
            yield {
                **row,
                "kind": _MEMBER,
                "ticket": canonical.ticket,
                "leads": canonical.ticket == row["ticket"],
            }
            if trie.n_bytes > max_bytes:
                yield from _emit_merged_candidates(trie)
                trie = PatriciaTrie()
    yield from _emit_merged_candidates(trie)


def _emit_merged_candidates(trie: PatriciaTrie) -> Iterator[dict]:
    return (
        _entry_to_candidate(text, terminal.owner._replace(n_rows=terminal.n_rows))
        for text, terminal in trie.items()
    )


def _message_to_entry(message: dict, n_rows: int) -> TrieEntry:
    return TrieEntry(
        math.inf if message["doc_id"] is None else message["doc_id"],
        message["ticket"],
        n_rows,
    )


def _get_doc_id(entry: TrieEntry) -> int | None:
    return None if entry.smallest_id == math.inf else entry.smallest_id


def _entry_to_candidate(text: bytes, entry: TrieEntry) -> dict:
    return {
        "kind": _CLAIM,
        "text": text,
        "doc_id": _get_doc_id(entry),
        "ticket": entry.ticket,
        "n_rows": entry.n_rows,
    }


def _resolve_candidates(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[dict]:
    """Resolve candidates into decisions. Members and spilled candidates pass through unchanged."""
    trie = PatriciaTrie()
    for block in blocks(batches):
        for row in block.to_pylist():
            if (
                row["kind"] != _CLAIM
                or trie.insert(row["text"], _message_to_entry(row, row["n_rows"]))
                is None
            ):
                yield row
            elif trie.n_bytes > max_bytes:
                yield from (
                    _entry_to_candidate(text, entry)
                    for text, terminal in trie.spill()
                    for entry in terminal.entries
                )
    for text, terminal in trie.items():
        yield from _emit_decisions(text, terminal)


def _emit_decisions(text: bytes, terminal: Terminal) -> Iterator[dict]:
    keep_id = _get_doc_id(terminal.owner)
    common_fields = {
        "kind": _VERDICT,
        "doc_id": keep_id,
        "n_rows": terminal.n_rows,
        "sha256": hashlib.sha256(text).digest(),
    }
    return (
        {**common_fields, "ticket": entry.ticket, "leads": entry == terminal.owner}
        for entry in terminal.entries
    )


def _to_record_batches(messages: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for message in messages:
        buffer.append(message)
        n_bytes += 100 + len(message.get("text") or b"")
        if n_bytes > BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _MESSAGE_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _MESSAGE_SCHEMA)
