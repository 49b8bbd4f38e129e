"""Deterministic pseudo-random values derived from a seed and a row key.

``rand()`` and ``randomSplit`` depend on partitioning, so their results can change when a task
is retried or the cluster is resized. Hash-based values are reproducible in both cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pergola.functions.numeric import double_sql, quoted


def portable_uniform(seed: int, key_cols: Sequence[str]) -> Column:
    """Return a uniform value in [0, 1) that any SQL engine can reproduce.

    The value is the first eight hex digits of the MD5 of ``seed:key``, divided by 2^32.
    """
    key_sql = ", ".join(f"string({quoted(name)})" for name in key_cols)
    hex_digits = f"substr(md5(concat_ws(':', '{int(seed)}', {key_sql})), 1, 8)"
    return F.expr(f"bigint(conv({hex_digits}, 16, 10)) / {double_sql(2**32)}")


def uniform(
    seed: int, key_col: str, draw_index: int, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniform value in [low, high). Each ``draw_index`` gives an independent value for the same key."""
    bits = f"shiftrightunsigned(xxhash64({int(seed)}L, {int(draw_index)}L, {quoted(key_col)}), 11)"
    return F.expr(
        f"{double_sql(low)} + {double_sql(high - low)} * ({bits} / {double_sql(2**53)})"
    )
