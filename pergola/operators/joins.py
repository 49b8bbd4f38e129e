"""Join utilities that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.functions.numeric import quoted
from pergola.runtime import checkpoint

HOT_KEY_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Hot keys beyond this limit each account for less than 1/10,000 of the rows and are not salted.
_MAX_SALTED_KEYS = 10_000
_PROBE_SHARE = 0.01


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left or inner join ``rows`` to a lookup ``table`` of any size with few rows per key.

    Adaptive query execution does not split a skewed partition when the other side comes directly
    from an aggregation, which is the usual case here. Instead, hot keys (including null) are
    detected by sampling the join keys. Their rows are salted by ``spread_by``, and only their
    lookup rows are replicated. Sampling affects partition balance, never the result.
    """
    key_hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    hot_keys = (
        rows.selectExpr(f"{key_hash_sql} AS digest")
        .sample(_PROBE_SHARE, seed=0)
        .groupBy("digest")
        .count()
        .filter(F.col("count") > hot_key_rows * _PROBE_SHARE)
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
        .collect()
    )
    if not hot_keys:
        return rows.join(table, list(on), how)

    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = math.ceil(hot_keys[0]["count"] / (hot_key_rows * _PROBE_SHARE))
    hot_key_hashes = ", ".join(f"{key.digest}L" for key in hot_keys)
    n_salts = F.expr(
        f"IF({key_hash_sql} IN ({hot_key_hashes}), {min(required_salts, 4 * n_partitions)}L, 1L)"
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a summary table that is usually small, such as one row per class or file.

    The summary's size is estimated first. If it is small enough, it is broadcast to avoid
    shuffling ``rows``. Otherwise, the join falls back to :func:`lookup`.
    """
    summary = checkpoint(summary)
    n_bytes = (
        summary.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(summary), list(on), how)
    return lookup(rows, summary, on, spread_by, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Left or inner join two DataFrames on their grouping columns, treating null keys as equal."""
    join_key = F.struct(*by)
    keyed_right = right.withColumn("_group", join_key).drop(*by)
    return (
        left.withColumn("_group", join_key)
        .join(keyed_right, "_group", how)
        .drop("_group")
    )
