"""Bootstrap confidence intervals for group means at the cost of an aggregation.

Sampling n values with replacement is a multinomial draw over the distinct values. Spark first
merges adjacent values into strata (fewer than two thousand for a group of a trillion rows), so
the resampling itself never touches individual rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.operators.columns import finite_value_counts
from pergola.operators.numbering import add_running_totals

# Values are stratified by the logit of their rank: the most extreme values in each tail get their
# own strata, and a more central stratum holds 1/32 as many values as lie beyond it. This preserves
# the effect on the interval of both outliers, however large, and the spread of the other values.
_STRATA_PER_LOGIT = 32


def mean_intervals(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the exact ``n`` and ``mean`` and the bootstrap ``ci_low`` and ``ci_high`` per class and ``measure``."""
    group_cols = [label_col, "measure"]
    stratum = F.expr(
        f"rint({_STRATA_PER_LOGIT} * ln((before + weight / 2) / (total - before - weight / 2)))"
    )
    value_counts_df = finite_value_counts(
        df.dropna(subset=[label_col]), columns, [label_col]
    )
    strata_df = (
        add_running_totals(value_counts_df, group_cols, ["value"], "weight")
        .groupBy(*group_cols, stratum.alias("stratum"))
        .agg(
            F.sum("weight").alias("n"),
            F.expr("sum(weight * value) / sum(weight) AS mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    tail_prob = (1 - confidence) / 2

    def bootstrap_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("low")
        counts, means, lows, highs = (
            table[name].to_numpy() for name in ("n", "mean", "low", "high")
        )
        n = int(counts.sum())
        rng = np.random.default_rng(
            [seed, zlib.crc32(repr([part.as_py() for part in key]).encode())]
        )
        resampled_means = rng.multinomial(n, counts / n, size=n_resamples) @ means / n
        ci_low, ci_high = np.clip(
            np.quantile(resampled_means, [tail_prob, 1 - tail_prob]), lows[0], highs[-1]
        )
        result = {
            "n": [n],
            "mean": [counts @ means / n],
            "ci_low": [ci_low],
            "ci_high": [ci_high],
        }
        return pa.table({**{name: table[name][:1] for name in group_cols}, **result})

    schema = strata_df.selectExpr(
        *group_cols, "n", "mean", "low AS ci_low", "high AS ci_high"
    ).schema
    # There are few strata, so without an explicit partition count Spark would coalesce them into one partition.
    repartitioned_df = strata_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *group_cols
    )
    return repartitioned_df.groupBy(*group_cols).applyInArrow(
        bootstrap_group, schema.toNullable()
    )
