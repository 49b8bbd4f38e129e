"""Aggregations for exploratory charts: box plots, histograms, pair plots and violin plots.

Large tables have too many points to plot individually, so each operator returns the aggregated
data needed to render the chart.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pergola.functions.numeric import double_sql, if_finite_sql, quoted
from pergola.operators.cleaning import Fence
from pergola.operators.columns import (
    finite_value_counts,
    unpivot_finite_values,
    measure_name,
    lookup_by_column_index,
    explode_value_pairs,
)
from pergola.operators.joins import join_summary
from pergola.operators.quantiles import Quantiles, exact_quantiles
from pergola.operators.statistics import QUARTILES, compute_moments
from pergola.runtime import concurrently, ensure_min_partitions
from pergola.sources.literal import create_literal_df

# Number of bandwidths by which the density grid extends past the minimum and maximum values.
_DENSITY_GRID_PADDING = 2
# Beyond this many bandwidths, a Gaussian kernel is below 3e-18 of its peak.
_KERNEL_CUTOFF = 9
# Bin numbers must fit in a bigint. Only an extreme outlier would hit this limit.
_MAX_BINS = 2**62


def box_plot_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per measure. Values exactly on an IQR fence are not outliers."""
    quartiles = exact_quantiles(df, columns, QUARTILES)
    fences = [Fence(name, q1, q3) for name, (q1, _, q3) in quartiles.items()]
    value = F.col("value")
    is_low_outlier = value < lookup_by_column_index(fence.lower for fence in fences)
    is_high_outlier = value > lookup_by_column_index(fence.upper for fence in fences)
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)
    return (
        unpivot_finite_values(df, list(quartiles))
        .groupBy("column_no")
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.count_if(is_low_outlier).alias("n_below"),
            F.count_if(is_high_outlier).alias("n_above"),
        )
        .select(measure_name(list(quartiles)), *_quartile_markers(quartiles), "*")
        .drop("column_no")
    )


def automatic_bin_count(n: int, extent: float, iqr: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, or 1 for a constant column."""
    if extent == 0:
        return 1
    sturges = math.ceil(math.log2(n) + 1)
    return (
        max(sturges, math.ceil(min(extent / (2 * iqr / n ** (1 / 3)), _MAX_BINS)))
        if iqr
        else sturges
    )


def histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute an equal-width histogram with quartile markers for each measure, omitting empty bins."""
    quartiles, ranges = concurrently(
        df.sparkSession,
        lambda: exact_quantiles(df, columns, QUARTILES),
        lambda: _compute_column_ranges(df, columns),
    )
    measures = list(quartiles)
    n_bins = lookup_by_column_index(
        automatic_bin_count(
            ranges[name].n, ranges[name].high - ranges[name].low, q3 - q1
        )
        for name, (q1, _, q3) in quartiles.items()
    ).cast("bigint")
    min_value = lookup_by_column_index(ranges[name].low for name in measures)
    bin_width = (
        lookup_by_column_index(ranges[name].high for name in measures) - min_value
    ) / n_bins
    return (
        unpivot_finite_values(df, measures)
        .withColumns({"low": min_value, "width": bin_width, "n_bins": n_bins})
        .groupBy(
            "column_no",
            F.expr(_bin_sql("value", "low", "width", "n_bins")).alias("bin"),
        )
        .agg(F.count("*").alias("n"))
        .withColumns(
            {"n_bins": n_bins, "lower_edge": min_value + (F.col("bin") - 1) * bin_width}
        )
        .select(
            measure_name(measures),
            "bin",
            "n_bins",
            "lower_edge",
            "n",
            *_quartile_markers(quartiles),
        )
    )


def pair_grid(
    df: DataFrame, columns: Sequence[str], label_col: str, n_cells: int = 100
) -> DataFrame:
    """Count rows per class on an ``n_cells`` by ``n_cells`` grid for each pair of ``columns``."""
    ranges = _compute_column_ranges(df, columns)
    binned_cols = []
    for name in columns:
        _, low, high = ranges.get(name, (0, 0.0, 0.0))
        cell_sql = _bin_sql(
            quoted(name),
            double_sql(low),
            double_sql((high - low) / n_cells),
            str(n_cells),
        )
        binned_cols.append(F.expr(if_finite_sql(name, f"int({cell_sql})")).alias(name))

    pairs = list(combinations(columns, 2))
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pair_names_df = create_literal_df(
        df.sparkSession, indexed_pairs, "pair int, measure_a string, measure_b string"
    )
    return (
        explode_value_pairs(
            ensure_min_partitions(
                df.dropna(subset=[label_col]).select(label_col, *binned_cols)
            ),
            pairs,
            [label_col],
        )
        .groupBy(
            "pair", label_col, F.col("a").alias("cell_a"), F.col("b").alias("cell_b")
        )
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(pair_names_df), "pair")
        .select("measure_a", "measure_b", label_col, "cell_a", "cell_b", "n")
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], label_col: str, n_points: int = 100
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate on a grid for each measure and class, using Scott's bandwidth.

    Each distinct value is evaluated once, and only at grid points within the kernel cutoff.
    A curve is produced only if the class has at least two distinct values for the measure.
    """
    group_cols = [label_col, "measure"]
    last_index = n_points - 1
    labelled_df = df.dropna(subset=[label_col])
    value_counts = finite_value_counts(labelled_df, columns, [label_col])
    kernels_df = (
        join_summary(
            value_counts,
            compute_moments(labelled_df, columns, [label_col]),
            on=group_cols,
            spread_by=["value"],
            how="inner",
        )
        .filter("min_value < max_value AND std > 0")
        .withColumn("h", F.expr("std * pow(n, -0.2D)"))
        .withColumn("start", F.expr(f"min_value - {_DENSITY_GRID_PADDING} * h"))
        .withColumn(
            "step",
            F.expr(f"(max_value + {_DENSITY_GRID_PADDING} * h - start) / {last_index}"),
        )
    )
    # Evaluate the minimum value on the full grid so points beyond every kernel's cutoff still get a row.
    grid_points_sql = f"""
        IF(value = min_value, sequence(0L, {last_index}), sequence(
            greatest(floor((value - {_KERNEL_CUTOFF} * h - start) / step), 0),
            least(ceil((value + {_KERNEL_CUTOFF} * h - start) / step), {last_index})))
    """
    return (
        kernels_df.withColumn("point", F.explode(F.expr(grid_points_sql)))
        .withColumn("x", F.expr("start + point * step"))
        .withColumn("z", F.expr("(x - value) / h"))
        .groupBy(*group_cols, F.expr("int(point + 1) AS point_no"))
        .agg(
            F.max("x").alias("x"),
            F.expr(
                "sum(weight * exp(-z * z / 2) / (n * h * sqrt(2 * pi()))) AS estimate"
            ),
        )
    )


class _ColumnRange(NamedTuple):
    n: int
    low: float
    high: float


def _compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, _ColumnRange]:
    summary_df = compute_moments(df, columns).select(
        "measure", "n", "min_value", "max_value"
    )
    return {name: _ColumnRange(*stats) for name, *stats in summary_df.collect()}


def _quartile_markers(quartiles: Quantiles) -> list[Column]:
    names = ("q1", "median", "q3")
    return [
        lookup_by_column_index(values[i] for values in quartiles.values()).alias(name)
        for i, name in enumerate(names)
    ]


def _bin_sql(value: str, min_value: str, bin_width: str, n_bins: str) -> str:
    """Build SQL for a value's 1-based equal-width bin number. The maximum value falls in the last bin."""
    return f"IF({bin_width} = 0, 1, least(floor(({value} - {min_value}) / {bin_width}) + 1, {n_bins}))"
