"""Counts, means, min/max, standard deviations and correlations over finite values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pergola.functions.numeric import finite, quoted, safe_divide
from pergola.operators.columns import explode_value_pairs
from pergola.operators.joins import join_null_safe
from pergola.operators.quantiles import exact_quantiles, compute_grouped_quantiles
from pergola.sources.literal import create_literal_df

QUARTILES = (0.25, 0.5, 0.75)
_FIVE_NUMBER_COLUMNS = ("min_value", "q1", "median", "q3", "max_value")
_SUMMARY_COLUMNS = ("n", "mean", "std", *_FIVE_NUMBER_COLUMNS)


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean``, ``min_value``, ``max_value`` and ``std`` per group and ``measure``.

    Uses a single aggregation, so ``df`` may be a streaming DataFrame. Measures with no finite
    values are omitted.
    """
    return _aggregate_moments(df, columns, by).filter("n > 0")


def compute_column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ungrouped :func:`compute_moments` statistics, with ``n`` = 0 for empty columns."""
    return _aggregate_moments(df, columns, by=())


def _aggregate_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    # Force std to 0 for constant values, since merging partial aggregates adds rounding error.
    summary_template = """
        struct(count({0}) AS n, try_divide(sum({0}), count({0})) AS mean, min({0}) AS min_value, max({0}) AS max_value,
               IF(count({0}) > 1 AND min({0}) = max({0}), 0, stddev_samp({0})) AS std) AS {0}
    """
    return (
        df.select(*by, *map(finite, columns))
        .groupBy(*by)
        .agg(*(F.expr(summary_template.format(quoted(name))) for name in columns))
        .unpivot(list(by), list(columns), "measure", "summary")
        .select(*by, "measure", "summary.*")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each column."""
    quartiles = create_literal_df(
        df.sparkSession,
        [
            (name, *values)
            for name, values in exact_quantiles(df, columns, QUARTILES).items()
        ],
        "measure string, q1 double, median double, q3 double",
    )
    return (
        compute_column_statistics(df, columns)
        .join(quartiles, "measure", "left")
        .select("measure", *_SUMMARY_COLUMNS)
    )


def compute_five_number_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the count, min, max and exact quartiles per group and measure with finite values."""
    quantile_exprs = [
        f"quantiles[{i}] AS {name}" for i, name in enumerate(_FIVE_NUMBER_COLUMNS)
    ]
    quantiles = compute_grouped_quantiles(df, columns, by, (0.0, *QUARTILES, 1.0))
    return quantiles.selectExpr(*map(quoted, by), "measure", "n", *quantile_exprs)


def describe_groups(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the :func:`describe` statistics per group and measure with finite values."""
    join_keys = [*by, "measure"]
    quartiles = compute_five_number_summary(df, columns, by).select(
        *join_keys, "q1", "median", "q3"
    )
    return join_null_safe(
        compute_moments(df, columns, by), quartiles, join_keys
    ).select(*join_keys, *_SUMMARY_COLUMNS)


def compute_cumulative_moments(
    df: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Return :func:`compute_moments` statistics up to and including each ``period``, such as a day.

    Rows are aggregated once per period. The aggregates are then merged with the pairwise
    update of Chan, Golub and LeVeque, which adds only non-negative terms and so is numerically
    stable when the variance is small relative to the mean.
    """
    window = Window.partitionBy("measure").orderBy(period)
    n = F.sum("n").over(window)
    cumulative_df = _aggregate_moments(df, columns, [period]).withColumns(
        {
            "own_n": F.col("n"),
            "own_mean": F.col("mean"),
            "n": n,
            "mean": safe_divide(F.sum(F.col("n") * F.col("mean")).over(window), n),
            "min_value": F.min("min_value").over(window),
            "max_value": F.max("max_value").over(window),
        }
    )
    mean_delta = F.coalesce(F.col("own_mean") - F.lag("mean").over(window), F.lit(0.0))
    within_sum_squares = F.expr("coalesce(std * std, 0) * (own_n - 1)")
    between_sum_squares = (
        mean_delta * mean_delta * F.expr("try_divide(own_n, n) * (n - own_n)")
    )
    std = F.expr(
        "CASE WHEN n > 1 THEN IF(min_value = max_value, 0, sqrt(squares / (n - 1))) END"
    )
    return cumulative_df.withColumn(
        "squares", F.sum(within_sum_squares + between_sum_squares).over(window)
    ).select(period, "measure", "n", "mean", "min_value", "max_value", std.alias("std"))


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ordered pair ``column_a``, ``column_b`` in one pass.

    Each pair uses the ``n`` rows where both values are finite. The correlation is null if
    either column is constant over those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    coefficient = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    pair_stats = (
        explode_value_pairs(df.select(*map(finite, columns)), pairs)
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.expr(
                f"CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN {coefficient} END AS r"
            ),
        )
    )
    pair_indices = {frozenset(pair): i for i, pair in enumerate(pairs)}
    matrix_cells = create_literal_df(
        df.sparkSession,
        [
            (a, b, pair_indices[frozenset((a, b))])
            for a, b in product(columns, repeat=2)
        ],
        "column_a string, column_b string, pair int",
    )
    return matrix_cells.join(F.broadcast(pair_stats), "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "IF(column_a = column_b OR abs(r) > 1, signum(r), r) AS correlation",
    )


def find_strongest_correlations(
    df: DataFrame, measures: Sequence[str], label_column: str
) -> DataFrame:
    """Return each ``measure``'s most strongly correlated ``partner`` and its ``label_correlation``."""
    other_column = F.col("column_b")
    correlation = F.col("correlation")
    is_candidate = (
        (other_column != F.col("column_a"))
        & (other_column != label_column)
        & correlation.isNotNull()
    )
    candidate = F.struct(
        -F.round(F.abs(correlation), 9), other_column.alias("partner"), correlation
    )
    return (
        compute_correlations(df, [*measures, label_column])
        .filter(F.col("column_a") != label_column)
        .groupBy(F.col("column_a").alias("measure"))
        .agg(
            F.min(F.when(is_candidate, candidate)).alias("best"),
            F.max(F.when(other_column == label_column, correlation)).alias(
                "label_correlation"
            ),
        )
        .select("measure", "best.partner", "best.correlation", "label_correlation")
    )
