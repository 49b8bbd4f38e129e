"""Keyed tables, views, splits and snapshots."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.domain import flowers, wines
from pergola.functions.numeric import all_finite
from pergola.jobs import cleanup, flower_features, wine_backfill
from pergola.jobs.definitions import (
    ARRIVAL,
    FLOWERS,
    FLOWERS_VIEW,
    HISTORY,
    WINE_FEATURES,
    WINE_FEATURES_VIEW,
    WINE_SAMPLES_VIEW,
    WRITE_ORDER_COLUMNS,
)
from pergola.operators.columns import drop_columns
from pergola.operators.expectations import violates_any_rule
from pergola.operators.latest import (
    get_top_n_values,
    get_head_and_tail,
    get_latest_per_key,
)
from pergola.operators.splitting import (
    TEST_FRACTION,
    assign_split,
    is_test,
    split_features_and_labels,
)
from pergola.plans.inputs import (
    FEATURES_AND_LABEL,
    read_current_wines,
    is_last_day,
    samples,
    load_wine_feature_table,
)
from pergola.runtime import checkpoint, concurrently
from pergola.sources.literal import create_literal_df
from pergola.sources.tables import read_table
from pergola.store import FeatureStore, TableSpec, ViewSpec

# The samples are always read in full, so their snapshot uses a negligible test fraction.
SAMPLES_TEST_SHARE = 0.0001

PREVIEW_ROWS = 5


def flower_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flower backfill; return the stored rows, flagged by whether they pass the table's range rules."""
    table = flower_features.backfill(
        FeatureStore.scratch(spark), read_table(spark, data_dir, "flower_history")
    )
    in_range = ~violates_any_rule(table.rules)
    return table.read().select(
        *flowers.MEASUREMENT_COLUMNS,
        F.col("origin_id").alias("row_id"),
        flowers.LABEL_COLUMN,
        in_range.alias("in_range"),
    )


def feature_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all writes into the feature table; return the latest record and write count per key."""
    store = FeatureStore.scratch(spark)
    load_wine_feature_table(store, data_dir)
    latest_df = drop_columns(
        store.table(WINE_FEATURES.name, WINE_FEATURES.version).read(),
        ["origin", "origin_id"],
    )
    writes = read_table(spark, data_dir, "wine_feature_writes")
    return latest_df.join(
        writes.groupBy(wines.KEY_COLUMN).agg(F.count("*").alias("n_writes")),
        wines.KEY_COLUMN,
    )


def feature_upsert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last day's writes into a table built from earlier days and report each key's ``outcome``."""
    writes = read_table(spark, data_dir, "wine_feature_writes")
    on_last_day = is_last_day(writes)
    last_day_writes = checkpoint(writes.filter(on_last_day))

    table = FeatureStore.scratch(spark).get_or_create_table(WINE_FEATURES)
    table.upsert(writes.filter(~on_last_day))
    existing_keys = table.read().select(
        wines.KEY_COLUMN, F.lit("updated").alias("outcome")
    )
    table.upsert(last_day_writes)

    updated_keys = existing_keys.join(
        last_day_writes.select(wines.KEY_COLUMN).distinct(),
        wines.KEY_COLUMN,
        "left_semi",
    )
    outcome = F.coalesce("outcome", F.when(on_last_day, "inserted").otherwise("kept"))
    merged_df = table.read().join(updated_keys, wines.KEY_COLUMN, "left")
    return merged_df.select(
        wines.KEY_COLUMN, "write_id", *FEATURES_AND_LABEL, outcome.alias("outcome")
    )


def keyed_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the wine feature table and two versions of the flower table, then list the stored tables."""
    store = FeatureStore.scratch(spark)
    history = flower_features.to_table_schema(
        read_table(spark, data_dir, "flower_history"), HISTORY, "row_id"
    )
    arrivals = flower_features.to_table_schema(
        read_table(spark, data_dir, "flower_arrivals"), ARRIVAL, "arrival_id"
    )

    def populate_table(spec: TableSpec, *batches: DataFrame) -> None:
        for batch_df in batches:
            store.get_or_create_table(spec).upsert(batch_df)
        store.get_or_create_table(spec)

    concurrently(
        spark,
        lambda: populate_table(FLOWERS, history),
        lambda: populate_table(replace(FLOWERS, version=2), history, arrivals),
        lambda: populate_table(
            WINE_FEATURES, read_table(spark, data_dir, "wine_feature_writes")
        ),
    )
    return store.list_tables().drop("description")


def flower_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flower keys with conflicting variety labels; the table silently keeps only one per key."""
    variety_counts = (
        read_table(spark, data_dir, "flower_history")
        .filter(all_finite(flowers.MEASUREMENT_COLUMNS))
        .groupBy(*flowers.MEASUREMENT_COLUMNS, flowers.LABEL_COLUMN)
        .agg(F.count("*").alias("n"), F.max("row_id").alias("last_row"))
    )
    n_labelled = F.when(F.col(flowers.LABEL_COLUMN).isNotNull(), F.col("n")).otherwise(
        0
    )
    return (
        variety_counts.groupBy(*flowers.MEASUREMENT_COLUMNS)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sort_array(F.collect_list(flowers.LABEL_COLUMN)).alias("varieties"),
            F.max_by(flowers.LABEL_COLUMN, "last_row").alias("kept_variety"),
            (F.sum(n_labelled) - F.max_by(n_labelled, "last_row")).alias("n_overruled"),
        )
        .filter(F.size("varieties") > 1)
    )


def feature_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the feature table, ordered by key."""
    writes = read_table(spark, data_dir, "wine_feature_writes")
    key = F.col(wines.KEY_COLUMN)
    head_keys, tail_keys = (
        get_top_n_values(writes, key, PREVIEW_ROWS, descending)
        for descending in (False, True)
    )
    latest_df = get_latest_per_key(
        writes.filter(key.isin(head_keys + tail_keys)),
        [wines.KEY_COLUMN],
        WRITE_ORDER_COLUMNS,
    )
    return get_head_and_tail(
        latest_df.select(wines.KEY_COLUMN, *FEATURES_AND_LABEL),
        [wines.KEY_COLUMN],
        PREVIEW_ROWS,
    )


def feature_view_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the wine feature view, reload it by name, and read it as model input."""
    store = FeatureStore.scratch(spark)
    load_wine_feature_table(store, data_dir)
    store.get_or_create_view(WINE_FEATURES_VIEW)

    view = store.view(WINE_FEATURES_VIEW.name, WINE_FEATURES_VIEW.version)
    df, (label,) = view.read(), view.spec.labels
    return df.select(
        *view.spec.key,
        F.array(*view.spec.features).cast("array<double>").alias("features"),
        F.col(label).alias("true_label"),
        view.is_trainable(df).alias("trainable"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the current wines 80/20 deterministically and write each split's features and labels separately."""
    split_df = assign_split(
        read_current_wines(spark, data_dir, *FEATURES_AND_LABEL), [wines.KEY_COLUMN]
    )
    df = checkpoint(split_df.select(wines.KEY_COLUMN, "split", *FEATURES_AND_LABEL))
    store = FeatureStore.scratch(spark)
    datasets = split_features_and_labels(
        df, [wines.KEY_COLUMN], wines.FEATURE_COLUMNS, [wines.LABEL]
    )
    concurrently(
        spark,
        *(
            partial(store.publish, name, dataset)
            for name, dataset in datasets._asdict().items()
        ),
    )
    return df


def training_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a train/test snapshot of each of the three views and return the row counts."""
    store = _create_store_with_tables(spark, data_dir)
    test_fractions = (
        (WINE_SAMPLES_VIEW, SAMPLES_TEST_SHARE),
        (WINE_FEATURES_VIEW, TEST_FRACTION),
        (FLOWERS_VIEW, TEST_FRACTION),
    )
    snapshots = store.snapshots.write_all(
        [
            (store.get_or_create_view(spec), fraction)
            for spec, fraction in test_fractions
        ]
    )
    row_counts = (
        snapshot.rows.agg(
            F.lit(spec.name).alias("view_name"),
            F.lit(fraction).alias("test_share"),
            F.count("*").alias("n_rows"),
            F.count_if(~is_test()).alias("n_train"),
            F.count_if(is_test()).alias("n_test"),
        )
        for snapshot, (spec, fraction) in zip(snapshots, test_fractions)
    )
    return reduce(DataFrame.unionByName, row_counts)


def snapshot_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily cleanup on a stored copy of the snapshot catalog and return a summary per view."""
    return cleanup.clear_views(_create_store_with_catalog(spark, data_dir))


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune a stored copy of the catalog to its latest 100 snapshots and report which are retained."""
    retention_df = cleanup.keep_within_limit(
        _create_store_with_catalog(spark, data_dir)
    )
    return retention_df.select("snapshot_id", "view_name", "view_version", "kept")


def snapshot_storage_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot four views twice; return each view's stored rows and bytes before and after the daily cleanup.

    Version 2 of the flower view is excluded from the cleanup, so its snapshots are retained.
    """
    store = _create_store_with_tables(spark, data_dir)
    specs = (
        WINE_SAMPLES_VIEW,
        WINE_FEATURES_VIEW,
        FLOWERS_VIEW,
        replace(FLOWERS_VIEW, version=2),
    )
    views = [store.get_or_create_view(spec) for spec in specs]
    store.snapshots.write_all([(view, TEST_FRACTION) for view in views] * 2)
    catalog_entries = (
        store.snapshots.entries().select("view_name", "view_version", "path").collect()
    )

    def get_storage_usage(spec: ViewSpec) -> tuple[int, ...]:
        paths = [
            path
            for name, version, path in catalog_entries
            if (name, version) == (spec.name, spec.version)
        ]
        return tuple(map(sum, zip(*map(store.snapshots.measure, paths))))

    usage_before = concurrently(
        spark, *(partial(get_storage_usage, spec) for spec in specs)
    )
    store.reopened().snapshots.delete_views(cleanup.CLEANED_VIEWS)
    usage_after = concurrently(
        spark, *(partial(get_storage_usage, spec) for spec in specs)
    )
    return create_literal_df(
        spark,
        [
            (
                view.spec.name,
                view.spec.version,
                view.read().count(),
                rows_before,
                rows_after,
                bytes_before,
                bytes_after,
            )
            for view, (rows_before, bytes_before), (rows_after, bytes_after) in zip(
                views, usage_before, usage_after
            )
        ],
        "view_name string, view_version bigint, view_rows bigint,"
        " rows_before bigint, rows_left bigint, bytes_before bigint, bytes_left bigint",
    )


def _create_store_with_tables(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = FeatureStore.scratch(spark)
    concurrently(
        spark,
        lambda: wine_backfill.upsert_samples(
            store, wine_backfill.assign_keys(samples(spark, data_dir))
        ),
        lambda: load_wine_feature_table(store, data_dir),
        lambda: flower_features.backfill(
            store, read_table(spark, data_dir, "flower_history")
        ),
    )
    return store


def _create_store_with_catalog(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = FeatureStore.scratch(spark)
    store.snapshots.adopt(read_table(spark, data_dir, "training_snapshots"))
    return store
