"""Assign documents to shards using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next
free slot in round-robin order. Slot counts differ by at most one between shards, and adding or removing
a shard remaps few of the other shards' slots. Rows are assigned using only built-in Spark functions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.llm.corpus import with_source_struct

TABLE_SIZE = 65_537

# Upper bound for the broadcast lookup table. Its size is configured and independent of the data volume.
MAX_TABLE_SIZE = 2**21

_SHARD_COLUMNS = ("slot", "shard")


def build_maglev_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard assigned to each slot. The result is independent of the order of ``shards``."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("Give at least one shard, and each only once.")
    is_prime = size > 1 and all(
        size % divisor for divisor in range(2, math.isqrt(size) + 1)
    )
    if not is_prime or not len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"The table size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}, not {size}."
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferred_slots in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def build_lookup_df(
    spark: SparkSession, shards: Sequence[int], size: int = TABLE_SIZE
) -> DataFrame:
    """Return the Maglev lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    shard_array = F.split(
        F.lit(",".join(map(str, build_maglev_table(shards, size)))), ","
    )
    slots_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(shard_array).alias(*_SHARD_COLUMNS)
    )
    return slots_df.withColumn("shard", F.col("shard").cast("int"))


def assign_shards(
    documents: DataFrame, shards: Sequence[int], size: int = TABLE_SIZE, seed: int = 0
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any input columns with those names.

    The slot is a hash of ``doc_id``, so rows with the same id are co-located, while duplicate texts and rows
    from the same source are spread across shards. Rows with a null id are hashed on their full text, with null
    treated as empty. Duplicate rows and other columns are preserved, and empty input returns no rows.
    """
    id_hash, text_hash = (
        F.xxhash64(F.lit(seed), column) for column in ("doc_id", "text")
    )
    slot = F.pmod(
        F.when(F.col("doc_id").isNull(), text_hash).otherwise(id_hash), F.lit(size)
    ).cast("int")
    lookup_df = build_lookup_df(documents.sparkSession, shards, size)
    sharded_df = (
        with_source_struct(documents)
        .withColumn("slot", slot)
        .join(F.broadcast(lookup_df), "slot")
    )
    passthrough_columns = (
        F.col(f"source.c{index}").alias(name)
        for index, name in enumerate(documents.columns)
        if name.lower() not in _SHARD_COLUMNS
    )
    return sharded_df.select(*passthrough_columns, *_SHARD_COLUMNS)


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to the new directory ``path`` as Parquet partitioned by ``shard``, and read them back.

    Large shards are split across multiple tasks and output files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. As ``size`` is prime, any step visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))
