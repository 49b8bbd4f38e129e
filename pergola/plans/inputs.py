"""Input readers and filters shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.domain import flowers, wines
from pergola.functions.times import MICROS_PER_DAY, timestamp_literal
from pergola.jobs.definitions import HISTORY, WINE_FEATURES, WRITE_ORDER_COLUMNS
from pergola.jobs.flower_features import to_table_schema
from pergola.jobs.wine_backfill import clean_samples
from pergola.operators.latest import get_latest_per_key
from pergola.operators.splitting import assign_split
from pergola.sources.tables import read_table
from pergola.store import FeatureStore, KeyedTable

FEATURES_AND_LABEL = (*wines.FEATURE_COLUMNS, wines.LABEL)


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wine history with duplicates, incomplete rows and outliers removed."""
    return clean_samples(read_table(spark, data_dir, "wine_assays"))


def read_current_wines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the latest write per wine key, with the key, ordering columns and requested columns."""
    writes = read_table(spark, data_dir, "wine_feature_writes").select(
        wines.KEY_COLUMN, *WRITE_ORDER_COLUMNS, *columns
    )
    return get_latest_per_key(writes, [wines.KEY_COLUMN], WRITE_ORDER_COLUMNS)


def read_trainable_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, features and quality of the current wines, dropping incomplete rows."""
    return (
        read_current_wines(spark, data_dir, *FEATURES_AND_LABEL)
        .drop(*WRITE_ORDER_COLUMNS)
        .dropna()
    )


def read_wines_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of :func:`read_trainable_wines` with a train/test ``split`` column."""
    return assign_split(read_trainable_wines(spark, data_dir), [wines.KEY_COLUMN])


def is_first_load(writes: DataFrame) -> Column:
    """Return a predicate matching the initial bulk load: writes with the earliest timestamp."""
    min_micros = writes.agg(F.min(F.unix_micros("written_at"))).first()[0]
    return F.col("written_at") <= timestamp_literal(min_micros)


def is_last_day(writes: DataFrame) -> Column:
    """Return a predicate matching writes on the same UTC day as the latest write."""
    max_micros = writes.agg(F.max(F.unix_micros("written_at"))).first()[0]
    return F.col("written_at") >= timestamp_literal(
        max_micros and max_micros - max_micros % MICROS_PER_DAY
    )


def read_latest_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest history row for each combination of the four measures."""
    history = to_table_schema(
        read_table(spark, data_dir, "flower_history"), HISTORY, "row_id"
    )
    return get_latest_per_key(history, flowers.MEASUREMENT_COLUMNS, ["origin_id"])


def load_wine_feature_table(store: FeatureStore, data_dir: str) -> KeyedTable:
    """Upsert all recorded writes into the wine feature table in ``store`` and return the table."""
    table = store.get_or_create_table(WINE_FEATURES)
    table.upsert(read_table(store.spark, data_dir, "wine_feature_writes"))
    return table
