"""Wine feature preparation: ingestion, cleaning, key assignment and binning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.domain import wines
from pergola.jobs import wine_backfill as backfill
from pergola.jobs import wine_ingest
from pergola.jobs.definitions import WINE_FEATURES, WINE_SAMPLES
from pergola.operators.binning import compare_occupancy, fit_cut_points
from pergola.operators.cleaning import (
    fence_report,
    fit_fences,
    is_complete,
    is_outlier,
    outlier_columns,
)
from pergola.operators.joins import join_null_safe
from pergola.operators.numbering import add_row_numbers
from pergola.plans.inputs import FEATURES_AND_LABEL, samples
from pergola.runtime import checkpoint, ensure_min_partitions
from pergola.sources.csv import OK, infer_types
from pergola.sources.literal import create_literal_df
from pergola.sources.tables import read_deduplicated, read_table
from pergola.store import FeatureStore


def wine_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wine backfill and return the resulting feature table."""
    return _backfill_features(spark, data_dir, exact=True)


def approx_wine_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wine backfill with fences and cut points from approximate quantiles, for very large datasets."""
    return _backfill_features(spark, data_dir, exact=False)


def wine_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV lines; return the loaded and quarantined records with their status."""
    store = FeatureStore.scratch(spark)
    wine_ingest.run(
        store, ensure_min_partitions(read_table(spark, data_dir, "wine_csv_lines"))
    )
    loaded_df = (
        store.table(wine_ingest.DELIVERED_WINES.name)
        .read()
        .withColumn("status", F.lit(OK))
    )
    malformed_df = (
        store.table(wine_ingest.MALFORMED_LINES.name).read().drop("line_text")
    )
    return malformed_df.unionByName(loaded_df, allowMissingColumns=True)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count populated values for each CSV file."""
    return infer_types(
        ensure_min_partitions(read_table(spark, data_dir, "wine_csv_lines"))
    )


def drop_incomplete_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete wines and deduplicate the rest, keeping the first record and its occurrence count."""
    return backfill.distinct_wines(read_table(spark, data_dir, "wine_assays"))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's outlier fences and counts of the distinct wines they exclude."""
    distinct_df = checkpoint(
        drop_incomplete_duplicates(spark, data_dir).select(*wines.MEASURES)
    )
    return fence_report(distinct_df, fit_fences(distinct_df, wines.MEASURES))


def approx_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save fences from approximate quartiles, then flag outliers among the distinct wines."""
    distinct_df = checkpoint(
        drop_incomplete_duplicates(spark, data_dir).select("row_id", *wines.MEASURES)
    )
    fences = backfill.fit_and_save_fences(
        FeatureStore.scratch(spark), distinct_df, exact=False
    )
    return distinct_df.select(
        "row_id",
        (~is_outlier(fences)).alias("kept"),
        outlier_columns(fences).alias("outlier_measures"),
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, duplicate, outlier and retained raw records per winery."""
    assays = read_table(spark, data_dir, "wine_assays")
    deduplicated_df = backfill.distinct_wines(assays, carry=["winery_id"])
    measures_df = checkpoint(deduplicated_df.select("winery_id", *wines.MEASURES))
    outlier_condition = is_outlier(fit_fences(measures_df, wines.MEASURES))

    # Derive the duplicate count by subtraction to avoid joining each raw row to its first occurrence.
    raw_counts = assays.groupBy("winery_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_complete(assays, wines.ASSAY_VALUE_COLUMNS)).alias(
            "n_incomplete"
        ),
    )
    outlier_counts = measures_df.groupBy("winery_id").agg(
        F.count_if(outlier_condition).alias("n_outlier"),
        F.count_if(~outlier_condition).alias("n_kept"),
    )
    return (
        join_null_safe(raw_counts, outlier_counts, ["winery_id"], "left")
        .fillna(0, ["n_outlier", "n_kept"])
        .selectExpr(
            *raw_counts.columns,
            "n_rows - n_incomplete - n_outlier - n_kept AS n_duplicate",
            "n_outlier",
            "n_kept",
        )
    )


def wine_samples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense keys to the cleaned, outlier-free wines, then upsert and return them without binning."""
    keyed_df = backfill.assign_keys(
        samples(spark, data_dir).select("row_id", *wines.MEASURES)
    )
    return backfill.upsert_samples(FeatureStore.scratch(spark), keyed_df).read()


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save per-measure statistics for the samples table and read them back."""
    store = FeatureStore.scratch(spark)
    backfill.save_statistics(store, samples(spark, data_dir))
    return store.statistics(WINE_SAMPLES.name, WINE_SAMPLES.version)


def dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based keys to the new wines, ordered by creation time with nulls last."""
    arrivals = read_deduplicated(spark, data_dir, "wine_arrivals").select(
        "arrival_id", "created_at"
    )
    return add_row_numbers(
        arrivals, [F.asc_nulls_last("created_at"), "arrival_id"], "dense_key"
    )


def bin_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the samples' quintile cut points."""
    cut_points = backfill.fit_and_save_cut_points(
        FeatureStore.scratch(spark), samples(spark, data_dir)
    )
    rows = [(measure, *cuts) for measure, cuts in cut_points.items()]
    return create_literal_df(
        spark, rows, "measure string, q20 double, q40 double, q60 double, q80 double"
    )


def bin_with_saved_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin and encode the new wines using saved cut points fitted on the samples."""
    store = FeatureStore.scratch(spark)
    backfill.fit_and_save_cut_points(store, samples(spark, data_dir))
    arrivals = read_table(spark, data_dir, "wine_arrivals")
    return backfill.encode(
        arrivals, backfill.load_cut_points(store), keep=["arrival_id"]
    ).distinct()


def bin_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's bin distribution between the samples and the new wines to detect drift."""
    baseline_df = samples(spark, data_dir)
    arrivals = read_deduplicated(spark, data_dir, "wine_arrivals")
    occupancy = compare_occupancy(
        baseline_df, arrivals, fit_cut_points(baseline_df, wines.BINNED_COLUMNS)
    )
    return occupancy.toDF(
        "measure", "bin", "n_samples", "n_arrivals", "sample_share", "arrival_share"
    )


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save cut points from approximate quantiles, then bin every raw wine."""
    assays = read_table(spark, data_dir, "wine_assays")
    cut_points = backfill.fit_and_save_cut_points(
        FeatureStore.scratch(spark), assays, exact=False
    )
    return backfill.encode(assays, cut_points, keep=["row_id"])


def _backfill_features(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    store = FeatureStore.scratch(spark)
    backfill.run(store, read_table(spark, data_dir, "wine_assays"), exact)
    return (
        store.table(WINE_FEATURES.name, WINE_FEATURES.version)
        .read()
        .select(wines.KEY_COLUMN, *FEATURES_AND_LABEL)
    )
