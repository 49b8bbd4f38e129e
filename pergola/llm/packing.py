"""Cut documents into pieces of tokens and pack these into as few sequences of a fixed length as possible."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pergola.llm.blocks import blocks, sizes_to_offsets, cut, concat_ranges, segment_ids
from pergola.llm.chunks import ENCODING_BLOCK_BYTES, ChunkCache
from pergola.llm.corpus import materialize, select_valid_utf8_texts
from pergola.llm.packing_plan import Run, plan_packing
from pergola.operators.numbering import add_row_numbers
from pergola.runtime import ensure_min_partitions

MAX_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` from 0, ``start``, ``length`` and ``ids`` as little-endian uint32.

    The tokenizer is a byte-level BPE file of the tokenizers library. A document is its ids and then
    ``end_id``, so a null or empty text is one token. Only a document longer than ``capacity`` is cut, into full
    pieces after a first one that may be shorter. Repeated rows and rows without an id are cut like any other.
    Texts of any length are read whole, other columns are ignored, and an empty table gives no rows.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    if tokenizer.normalizer or getattr(
        tokenizer.pre_tokenizer, "add_prefix_space", True
    ):
        raise ValueError(
            "The tokenizer must be byte-level, without normalisation or a prefix space."
        )
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _build_chunk_cache(Tokenizer.from_str(definition.value))
        for block in blocks(batches, ENCODING_BLOCK_BYTES):
            ids, bounds = cache.encode(block["text"])
            yield _build_piece_batch(
                block["doc_id"],
                np.insert(ids, bounds[1:], end_id),
                np.diff(bounds) + 1,
                capacity,
            )

    return ensure_min_partitions(select_valid_utf8_texts(documents)).mapInArrow(
        cut_batches, _PIECE_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, by which a piece can be verified without its ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    n_groups: int = 256,
    small_share: float = 0.125,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is from 1 to ``capacity``.

    Sequences count from 0 and are filled without gaps. Only the histogram of lengths is collected. The plan
    made from it (see :func:`plan_packing`) is broadcast, and each piece finds its place there by its rank.
    Pieces of equal length are ranked by a hash of their other columns, which move only once, in the last join.
    Input columns named ``sequence_id`` or ``offset`` are replaced, and no pieces give no sequences.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    # The serial number spreads even identical pieces over the ranges in which they are ranked.
    rows = pieces.select(
        "length",
        F.struct(*columns).alias("piece"),
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = materialize(rows.withColumn("tie", F.xxhash64("piece")), "pieces")
    checked = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(checked).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have a length outside 1 to {capacity}."
        )
    runs = np.array(
        plan_packing(counts, capacity, n_groups, small_share), np.int64
    ).reshape(-1, len(Run._fields))
    plan = pieces.sparkSession.sparkContext.broadcast(runs)

    def place(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        run = Run(*plan.value[np.searchsorted(plan.value[:, 0], ranks, "right") - 1].T)
        sequence, neighbours = np.divmod(
            ranks.to_numpy() - run.first_rank, run.per_sequence
        )
        found = [
            run.first_sequence + sequence,
            run.first_offset + neighbours * lengths.to_numpy(),
        ]
        return pa.StructArray.from_arrays(found, ["sequence_id", "offset"])

    ranked = add_row_numbers(
        rows.drop("piece"), [F.desc("length"), "tie", "serial"], "rank"
    )
    placed = F.arrow_udf(place, "sequence_id long, offset long")("rank", "length")
    places = ranked.select("serial", placed.alias("placed"))
    return rows.join(places.hint("merge"), "serial").select("piece.*", "placed.*")


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids``, ``n_tokens``, and the ``doc_ids`` and ``offsets`` of its pieces in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = placed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "parts.ids", F.lit(b""), lambda before, ids: F.concat(before, ids)
        ).alias("ids"),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _build_chunk_cache(tokenizer: Tokenizer) -> ChunkCache:
    # A task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    # A byte-level token is spelled with one character per byte.
    return ChunkCache(
        encode_texts,
        [len(tokenizer.id_to_token(id_)) for id_ in range(tokenizer.get_vocab_size())],
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = (n_tokens + capacity - 1) // capacity
    rows = segment_ids(n_pieces)
    numbers = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = n_tokens[rows] - (n_pieces[rows] - 1 - numbers) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": numbers.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": cut(
                ids.astype("<u4").view(np.uint8), 4 * sizes_to_offsets(lengths)
            ).cast(pa.binary()),
        }
    )
