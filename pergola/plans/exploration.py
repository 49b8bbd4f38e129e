"""Exploratory analysis of the raw tables: summaries, frequencies, correlations and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.domain import flowers, wines
from pergola.functions.times import utc_day
from pergola.operators import distributions, profile, statistics
from pergola.operators.bootstrap import mean_intervals
from pergola.operators.quantiles import compute_column_quantiles
from pergola.plans.inputs import samples
from pergola.runtime import checkpoint, ensure_min_partitions
from pergola.sources.literal import create_literal_df
from pergola.sources.tables import read_deduplicated, read_table

NUMERIC_WINE_COLUMNS = (*wines.MEASURES, wines.LABEL)

# Percentiles for the quartiles and the bin boundaries.
PERCENT_POINTS = (20, 25, 40, 50, 60, 75, 80)


def wine_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per numeric wine column."""
    summary = statistics.describe(_read_assays(spark, data_dir), NUMERIC_WINE_COLUMNS)
    return summary.withColumnRenamed("measure", "column_name")


def categorical_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of wine type and flower variety."""
    return profile.describe_values(
        _count_classes(spark, data_dir, wines.TYPE_COLUMN),
        [wines.TYPE_COLUMN, flowers.LABEL_COLUMN],
    )


def class_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wine type, quality and flower variety, ranked by descending frequency."""
    counts = checkpoint(_count_classes(spark, data_dir, wines.TYPE_COLUMN, wines.LABEL))
    return profile.rank_values(counts).withColumnRenamed("value", "class_value")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and populated and missing counts per column of both history tables."""
    wine_columns, flower_columns = (
        profile.null_counts(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("wine_assays", "flower_history")
    )
    return wine_columns.unionByName(flower_columns)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each wine column and the number of distinct wines."""
    return profile.approximate_distinct_counts(
        _read_assays(spark, data_dir), wines.ASSAY_VALUE_COLUMNS
    )


def wine_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and quintiles of each raw wine measure."""
    return _compute_percentiles(_read_assays(spark, data_dir), "value", exact=True)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and quintiles of each raw wine measure with a quantile sketch."""
    return _compute_percentiles(_read_assays(spark, data_dir), "estimate", exact=False)


def wine_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all numeric columns of the raw wine history."""
    return statistics.compute_correlations(
        ensure_min_partitions(_read_assays(spark, data_dir)), NUMERIC_WINE_COLUMNS
    )


def redundant_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each measure's strongest correlation in the cleaned samples to identify redundant ones."""
    return statistics.find_strongest_correlations(
        samples(spark, data_dir), wines.MEASURES, wines.LABEL
    )


def winery_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's statistics and exact median per winery, regardless of group size."""
    summary = statistics.describe_groups(
        _read_assays(spark, data_dir), wines.MEASURES, ["winery_id"]
    )
    return summary.select(
        "winery_id", "measure", "n", "mean", "min_value", "median", "max_value", "std"
    )


def statistics_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative statistics of the wine arrivals as of each daily insert."""
    arrivals = read_deduplicated(spark, data_dir, "wine_arrivals").dropna(
        subset=["created_at"]
    )
    return statistics.compute_cumulative_moments(
        arrivals.withColumn("commit_day", utc_day("created_at")),
        wines.MEASURES,
        "commit_day",
    )


def measure_means_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's mean per quality for bar charts."""
    labelled_df = _read_assays(spark, data_dir).dropna(subset=[wines.LABEL])
    return statistics.compute_moments(labelled_df, wines.MEASURES, [wines.LABEL]).drop(
        "min_value", "max_value"
    )


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval of each measure's mean per quality for error bars."""
    return mean_intervals(_read_assays(spark, data_dir), wines.MEASURES, wines.LABEL)


def wine_quartiles_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's min, max and exact quartiles per quality for violin plot markers."""
    labelled_df = _read_assays(spark, data_dir).dropna(subset=[wines.LABEL])
    return statistics.compute_five_number_summary(
        labelled_df, wines.MEASURES, [wines.LABEL]
    )


def flower_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the four flower measures, overall and per variety."""
    history = read_table(spark, data_dir, "flower_history")
    overall_df = history.withColumns(
        {
            "grouping_level": F.lit("all"),
            flowers.LABEL_COLUMN: F.lit(None).cast("string"),
        }
    )
    per_variety_df = history.dropna(subset=[flowers.LABEL_COLUMN]).withColumn(
        "grouping_level", F.lit("variety")
    )
    return statistics.describe_groups(
        overall_df.unionByName(per_variety_df),
        flowers.MEASUREMENT_COLUMNS,
        ["grouping_level", flowers.LABEL_COLUMN],
    )


def wine_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each wine measure."""
    return distributions.box_plot_statistics(
        _read_assays(spark, data_dir), wines.MEASURES
    )


def wine_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric wine column, with automatic binning and quartile markers."""
    bins = distributions.histograms(_read_assays(spark, data_dir), NUMERIC_WINE_COLUMNS)
    return bins.withColumnRenamed("measure", "column_name")


def measure_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each pair of wine measures per quality for the pair plot."""
    return distributions.pair_grid(
        _read_assays(spark, data_dir), wines.MEASURES, wines.LABEL
    )


def flower_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each pair of flower measures per variety for the pair plot."""
    return distributions.pair_grid(
        read_table(spark, data_dir, "flower_history"),
        flowers.MEASUREMENT_COLUMNS,
        flowers.LABEL_COLUMN,
    )


def wine_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each wine measure per quality for violin plots."""
    return distributions.density_curves(
        _read_assays(spark, data_dir), wines.MEASURES, wines.LABEL
    )


def flower_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each flower measure per variety for violin plots."""
    history = read_table(spark, data_dir, "flower_history")
    return distributions.density_curves(
        history, flowers.MEASUREMENT_COLUMNS, flowers.LABEL_COLUMN
    )


def _read_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_assays")


def _count_classes(spark: SparkSession, data_dir: str, *wine_columns: str) -> DataFrame:
    variety_counts = profile.value_counts(
        read_table(spark, data_dir, "flower_history"), [flowers.LABEL_COLUMN]
    )
    return profile.value_counts(
        _read_assays(spark, data_dir), wine_columns
    ).unionByName(variety_counts)


def _compute_percentiles(
    assays: DataFrame, output_column: str, exact: bool
) -> DataFrame:
    quantiles = compute_column_quantiles(
        assays,
        wines.MEASURES,
        [percentile / 100 for percentile in PERCENT_POINTS],
        exact,
    )
    percentiles_df = create_literal_df(
        assays.sparkSession,
        [
            (name, *pair)
            for name, values in quantiles.items()
            for pair in zip(PERCENT_POINTS, values)
        ],
        f"measure string, percent_point int, {output_column} double",
    )
    moments_df = statistics.compute_moments(assays, wines.MEASURES)
    return moments_df.join(percentiles_df, "measure").select(
        "measure", "percent_point", "n", output_column
    )
