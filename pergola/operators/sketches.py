"""Two-stage sketch aggregation over entire tables, avoiding a single-task merge bottleneck."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_MERGE_PARTITIONS = 256


def aggregate_sketches(
    df: DataFrame,
    sketches: Mapping[str, Column],
    merge_fn: Callable[[str], Column],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``df`` into a single row containing the named ``sketches`` and optional ``counts``.

    A global aggregation would send every scan task's sketch to a single task. Instead, sketches are
    first merged across a few hundred tasks, and the partial results are combined with ``merge_fn``.
    """
    counts = counts or {}
    return (
        df.groupBy(F.spark_partition_id() % _NUM_MERGE_PARTITIONS)
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in {**sketches, **counts}.items())
        )
        .agg(
            *(merge_fn(name).alias(name) for name in sketches),
            *(F.sum(name).alias(name) for name in counts),
        )
    )
