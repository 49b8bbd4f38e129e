"""Near-duplicate detection using SimHash fingerprints and exact search in a vantage-point tree.

The top levels of the tree route distinct fingerprints to overlapping shards. Each shard builds its own
subtree, finds all close pairs and emits only the edges needed to preserve its connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pergola.llm.blocks import to_utf8_bytes, blocks
from pergola.llm.components import connected_components
from pergola.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    materialize,
    restore_source_columns,
    estimate_num_partitions,
    select_texts,
)
from pergola.llm.vantage import find_component_roots, fit_shards, route_to_shards
from pergola.operators.joins import lookup
from pergola.runtime import ensure_min_partitions

HASH_SEED = 42
SHARD_POINTS = 50_000

_VOTES_AT_ONCE = 2**16 - 1

# Size limits for the broadcast top levels of the tree and for the sample used to fit them.
# They affect only shard balance, never which pairs are found.
_SAMPLE_PER_SHARD = 128
_MAX_SAMPLE_SHARE = 0.1
_MAX_SAMPLE = 1_000_000
_MAX_SPLITS = 200_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each space-joined shingle is hashed
    with XXH64, and an output bit is set if it is set in more than half of the hashes. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        text_blocks = blocks([pa.record_batch({"text": texts})])
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for block in text_blocks
            for text in to_utf8_bytes(block["text"])
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return F.arrow_udf(compute_fingerprints, "long")(F.coalesce(text, F.lit("")))


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int = 2, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) with the same components as all pairs within ``max_distance`` bits.

    ``distinct_df`` must be materialized and unique on ``fingerprint``.
    """
    spark = distinct_df.sparkSession
    n_points = max(distinct_df.count(), 1)
    shard_size = n_points / estimate_num_partitions(spark, n_points, shard_points)
    fraction = min(
        _SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE_SHARE, _MAX_SAMPLE / n_points
    )
    sample = _to_uint64(
        distinct_df.select("fingerprint")
        .sample(fraction, seed=0)
        .toArrow()["fingerprint"]
    )
    broadcast_splits = spark.sparkContext.broadcast(
        fit_shards(sample, max_distance, max(fraction * shard_size, 32), _MAX_SPLITS)
    )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, points = zip(
                *route_to_shards(
                    _to_uint64(batch["fingerprint"]),
                    broadcast_splits.value,
                    max_distance,
                )
            )
            columns = np.repeat(
                shard_ids, [len(group) for group in points]
            ), np.concatenate(points).view(np.int64)
            yield pa.record_batch(list(columns), ["shard", "fingerprint"])

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(_to_uint64(shard["fingerprint"]))
        roots = find_component_roots(points, max_distance)
        is_non_root = roots != points
        return pa.table(
            {
                "fingerprint": points[is_non_root].view(np.int64),
                "other": roots[is_non_root].view(np.int64),
            }
        )

    routed_df = distinct_df.select("fingerprint").mapInArrow(
        route_batches, "shard long, fingerprint long"
    )
    shard_groups = routed_df.repartition(
        estimate_num_partitions(spark, len(broadcast_splits.value), 8), "shard"
    ).groupBy("shard")
    return shard_groups.applyInArrow(find_shard_edges, "fingerprint long, other long")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint 0 and are matched normally, as are rows with a null id. ``component_id`` is null only if every
    id in the component is null. Duplicate rows each produce a result, and SimHash bit ties resolve to 0.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = ensure_min_partitions(select_texts(documents)).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _with_component_min_id(
        fingerprints_df, "doc_id", max_distance, shard_points
    ).selectExpr("doc_id", "fingerprint", "smallest AS component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component, unchanged."""
    corpus = Corpus.of(documents)
    key_struct = F.struct(*DOC_KEY_COLUMNS).alias("address")
    fingerprints_df = corpus.rows.select(
        key_struct, fingerprint("text", shingle_words).alias("fingerprint")
    )
    canonical_df = _with_component_min_id(
        fingerprints_df, "address", max_distance, shard_points
    ).filter("address = smallest")
    return restore_source_columns(
        corpus.one_row_each(canonical_df.select("address.*")), documents
    )


def _with_component_min_id(
    fingerprints_df: DataFrame, id_column: str, max_distance: int, shard_points: int
) -> DataFrame:
    """Add each component's minimum id as ``smallest``. Joins are salted for large components and duplicate groups."""
    # Salt on a unique row id so that rows with duplicate or null ids are also distributed.
    fingerprints_df = materialize(
        fingerprints_df.withColumn("serial", F.monotonically_increasing_id()),
        "fingerprints",
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(id_column).alias("smallest")),
        "distinct",
    )
    roots_df = connected_components(
        link_fingerprints(distinct_df, max_distance, shard_points)
    )
    # These tables scale with the corpus, so never broadcast them, even when they are small.
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    components_df = materialize(
        components_df.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    min_ids_df = materialize(
        components_df.groupBy("root").agg(F.min("smallest").alias("smallest")),
        "leaders",
    ).hint("merge")
    mapping_df = lookup(
        components_df.drop("smallest"),
        min_ids_df,
        on=["root"],
        spread_by=["fingerprint"],
        how="inner",
    ).drop("root")
    return lookup(
        fingerprints_df,
        mapping_df.hint("merge"),
        on=["fingerprint"],
        spread_by=["serial"],
        how="inner",
    ).drop("serial")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(fingerprints, np.int64).view(np.uint64)
