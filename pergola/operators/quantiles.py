"""Exact and approximate quantiles of the finite values in numeric columns.

The exact quantile p of n sorted values is the linear interpolation ``a + f * (b - a)``, where a and
b are the values on either side of position ``p * (n - 1)`` and f is its fractional part. Rounded
measurements often fall exactly on a quantile, so results must match this formula bit for bit.

Spark's ``percentile`` is not used because it holds every distinct value of a group in one task,
and its interpolation can differ from this formula in the least significant bit.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, batched, groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pergola.functions.numeric import (
    double_sql,
    double_array_sql,
    finite,
    quoted,
    safe_divide,
)
from pergola.operators.columns import (
    finite_value_counts,
    unpivot_finite_values,
    lookup_by_column_index,
)
from pergola.operators.joins import join_summary
from pergola.operators.numbering import add_running_totals
from pergola.operators.sketches import aggregate_sketches
from pergola.runtime import checkpoint

Quantiles = dict[str, tuple[float, ...]]

MAX_COLLECTED_RUNS = 50_000
SMALL_GROUP_ROWS = 5_000

# A KLL sketch of this size has a rank error below 0.00036 * n with 99% confidence. SKETCH_ERROR
# corresponds to seven standard deviations.
SKETCH_ERROR = 0.001
_SKETCH_SIZE = 8192

# If large groups hold more than this fraction of rows, a separate scan for small groups is not worthwhile.
_NEARLY_ALL = 0.8


def compute_column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
) -> Quantiles:
    """Return quantiles keyed by column name, omitting columns with no finite values."""
    return (exact_quantiles if exact else approximate_quantiles)(
        rows, columns, probabilities
    )


def approximate_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> Quantiles:
    """Estimate quantiles in a single pass, with a rank error within ``SKETCH_ERROR * n``.

    The sketch is randomised, so results vary slightly between runs.
    """
    sketches_df = aggregate_sketches(
        rows,
        {name: F.kll_sketch_agg_double(finite(name), _SKETCH_SIZE) for name in columns},
        F.kll_merge_agg_double,
    )
    ranks = F.expr(double_array_sql(probabilities))
    estimates = [
        F.when(
            F.kll_sketch_get_n_double(name) > 0,
            F.kll_sketch_get_quantile_double(name, ranks),
        )
        for name in columns
    ]
    return {
        name: tuple(values)
        for name, values in zip(columns, sketches_df.select(*estimates).first())
        if values
    }


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_collected_runs: int = MAX_COLLECTED_RUNS,
) -> Quantiles:
    """Compute exact quantiles of entire columns in two passes, without a global sort.

    The first pass uses a sketch to estimate a narrow interval around each quantile. The second gets
    exact ranks by counting each distinct value within the intervals and each gap as a single bucket.
    """
    bound_probs = [
        min(max(p + sign * SKETCH_ERROR, 0.0), 1.0)
        for p in sorted(probabilities)
        for sign in (-1, 1)
    ]
    bounds = approximate_quantiles(rows, columns, bound_probs)
    if not bounds:
        return {}
    measures = list(bounds)

    runs_df = checkpoint(_build_value_runs(rows, bounds))
    collected_runs = runs_df.limit(max_collected_runs + 1).collect()
    if len(collected_runs) <= max_collected_runs:
        runs_by_column = groupby(sorted(collected_runs), key=lambda run: run.column_no)
        quantiles = {
            measures[i]: _interpolate_collected(list(runs), probabilities)
            for i, runs in runs_by_column
        }
    else:
        results = _interpolate(runs_df, ["column_no"], probabilities).collect()
        quantiles = {
            measures[result.column_no]: tuple(result.quantiles) for result in results
        }

    # If the sketch bounds missed a quantile, fall back to ranking the full column so the result stays exact.
    unresolved_columns = [name for name in measures if None in quantiles[name]]
    if unresolved_columns:
        results = _compute_quantiles_distributed(
            rows, unresolved_columns, [], probabilities
        ).collect()
        quantiles.update(
            {result.measure: tuple(result.quantiles) for result in results}
        )
    return {name: quantiles[name] for name in measures}


def compute_grouped_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    probabilities: Sequence[float],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute the count ``n`` and an array of exact ``quantiles`` per group and ``measure``.

    Groups can be numerous, very large, or both, so their sizes are computed first. Small groups are
    sorted in memory. Large groups are reduced to value counts before the shuffle and ranked across tasks.
    """
    keyed_df = rows.select(*by, *map(finite, columns), F.struct(*by).alias("_group"))
    sizes_df = checkpoint(keyed_df.groupBy("_group").agg(F.count("*").alias("_size")))
    is_large = F.col("_size") > small_group_rows
    large_group_row_fraction = sizes_df.agg(
        safe_divide(F.sum(F.when(is_large, F.col("_size"))), F.sum("_size"))
    ).first()[0]
    if not large_group_row_fraction:
        return _compute_quantiles_in_memory(keyed_df, columns, by, probabilities)
    if large_group_row_fraction > _NEARLY_ALL:
        return _compute_quantiles_distributed(rows, columns, by, probabilities)

    joined_df = join_summary(
        keyed_df, sizes_df.filter(is_large), on=["_group"], spread_by=columns
    )
    return _compute_quantiles_in_memory(
        joined_df.filter("_size IS NULL"), columns, by, probabilities
    ).unionByName(
        _compute_quantiles_distributed(
            joined_df.filter("_size IS NOT NULL"), columns, by, probabilities
        )
    )


def _compute_quantiles_in_memory(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    quantile_exprs = []
    for p in probabilities:
        position = f"{double_sql(p)} * (size(values) - 1)"
        lower, upper = (
            f"get(values, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        quantile_exprs.append(
            f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
        )
    return (
        rows.groupBy(*by)
        .agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in columns))
        .unpivot(list(by), list(columns), "measure", "values")
        .filter("size(values) > 0")
        .withColumns(
            {
                "n": F.size("values").cast("bigint"),
                "quantiles": F.array(*map(F.expr, quantile_exprs)),
            }
        )
        .drop("values")
    )


def _compute_quantiles_distributed(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    group_cols = [*by, "measure"]
    runs_df = finite_value_counts(rows, columns, by).selectExpr(
        *map(quoted, group_cols), "value AS low", "value AS high", "weight AS n"
    )
    return _interpolate(runs_df, group_cols, probabilities)


def _build_value_runs(rows: DataFrame, bounds: Quantiles) -> DataFrame:
    """Aggregate each column into ``(low, high, n)`` runs: one per distinct value within ``bounds``, one per gap."""
    value = F.col("value")
    bucket = F.when(F.lit(False), 0)
    for i, (lower_bounds, upper_bounds) in enumerate(
        batched(zip(*bounds.values()), 2), start=1
    ):
        bucket = bucket.when(value < lookup_by_column_index(lower_bounds), i).when(
            value <= lookup_by_column_index(upper_bounds), 0
        )
    return (
        unpivot_finite_values(rows, list(bounds))
        .withColumn("stretch", bucket.otherwise(-1))
        .groupBy("column_no", "stretch", F.expr("IF(stretch = 0, value, 0)"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("n"),
        )
        .select("column_no", "low", "high", "n")
    )


def _interpolate(
    runs_df: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Interpolate quantiles from runs. A rank strictly inside a multi-value run has no known value and yields null."""

    def value_at_rank_sql(rank: str) -> str:
        return (
            f"max(CASE WHEN {rank} = before + n - 1 THEN high"
            f" WHEN {rank} = before OR (low = high AND {rank} > before AND {rank} < before + n)"
            " THEN low END)"
        )

    quantile_exprs = []
    for p in probabilities:
        position = f"{double_sql(p)} * (total - 1)"
        lower = value_at_rank_sql(f"floor({position})")
        upper = value_at_rank_sql(f"ceil({position})")
        quantile_exprs.append(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
        )
    return (
        add_running_totals(runs_df, by, ["low"], "n")
        .groupBy(*by)
        .agg(
            F.max("total").alias("n"),
            F.expr(f"array({', '.join(quantile_exprs)}) AS quantiles"),
        )
    )


def _interpolate_collected(
    runs: Sequence[Row], probabilities: Sequence[float]
) -> tuple[float | None, ...]:
    """Interpolate quantiles from one column's sorted runs. Driver-side equivalent of :func:`_interpolate`."""
    cumulative_counts = list(accumulate(run.n for run in runs))

    def get_value_at_rank(rank: int) -> float | None:
        index = bisect_right(cumulative_counts, rank)
        run = runs[index]
        if rank == cumulative_counts[index] - 1:
            return run.high
        return (
            run.low
            if run.low == run.high or rank == cumulative_counts[index] - run.n
            else None
        )

    def interpolate_at(position: float) -> float | None:
        lower = get_value_at_rank(math.floor(position))
        upper = get_value_at_rank(math.ceil(position))
        return (
            None if None in (lower, upper) else lower + (position % 1) * (upper - lower)
        )

    return tuple(interpolate_at(p * (cumulative_counts[-1] - 1)) for p in probabilities)
