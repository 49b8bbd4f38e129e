"""Populate the flower table from the backfill, daily batches and synthetic data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.domain import flowers
from pergola.functions.numeric import all_finite
from pergola.jobs.csv_history import load_csv
from pergola.jobs.definitions import ARRIVAL, FLOWER_RULES, FLOWERS, HISTORY
from pergola.operators.expectations import validate_batches
from pergola.operators.joins import join_summary
from pergola.operators.synthetic import sample_from_class_bounds
from pergola.runtime import checkpoint
from pergola.sources.tables import SCHEMAS
from pergola.store import FeatureStore, KeyedTable
from pergola.store.tables import STRICT

BATCH_REPORT = "flower_batches"


def create_table(store: FeatureStore) -> KeyedTable:
    """Get or create the flower table, attaching strict range validation rules if it has no rules yet."""
    table = store.get_or_create_table(FLOWERS)
    if not table.rules:
        table.save_rules(FLOWER_RULES, STRICT)
    return table


def backfill(store: FeatureStore, history: DataFrame) -> KeyedTable:
    """Upsert historical data without validation. The rules apply only to later writes."""
    table = create_table(store)
    table.upsert(to_table_schema(history, HISTORY, "row_id"), validate=False)
    return table


def read_history_csv(store: FeatureStore, path: str) -> DataFrame:
    """Read flower CSV files with headers as input for :func:`backfill`, quarantining malformed records."""
    return load_csv(
        store,
        path,
        "malformed_flower_records",
        flowers.CSV_HEADERS,
        SCHEMAS["flower_history"],
    )


def upsert_valid_batches(store: FeatureStore, incoming_df: DataFrame) -> DataFrame:
    """Upsert the batches that pass the table's rules; one failing row rejects its whole batch.

    Returns the validation result for each batch, which is also published as the ``flower_batches`` report.
    """
    table = store.table(FLOWERS.name, FLOWERS.version)
    store.publish(
        BATCH_REPORT,
        validate_batches(
            incoming_df.dropDuplicates(["arrival_id"]), table.rules, "batch_id"
        ),
    )
    batch_results = store.report(BATCH_REPORT)
    accepted_batches = batch_results.filter("accepted").select("batch_id")
    valid_df = join_summary(
        incoming_df,
        accepted_batches,
        on=["batch_id"],
        spread_by=["arrival_id"],
        how="inner",
    )
    table.upsert(to_table_schema(valid_df, ARRIVAL, "arrival_id"))
    return batch_results


def generate_flowers(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    """Generate synthetic flowers, numbered by ``flower_no``, each within the bounds of a random variety."""
    ids_df = spark.range(n_rows).toDF("flower_no")
    return sample_from_class_bounds(
        ids_df,
        "flower_no",
        flowers.VARIETY_BOUNDS,
        flowers.MEASUREMENT_COLUMNS,
        flowers.LABEL_COLUMN,
        seed,
    )


def upsert_synthetic(store: FeatureStore, n_rows: int, seed: int) -> DataFrame:
    """Generate, validate, upsert and return ``n_rows`` synthetic flowers."""
    synthetic_df = checkpoint(generate_flowers(store.spark, n_rows, seed))
    create_table(store).upsert(
        to_table_schema(synthetic_df, f"seed {seed}", "flower_no")
    )
    return synthetic_df


def to_table_schema(df: DataFrame, origin: str, id_col: str) -> DataFrame:
    """Project to the flower table schema. Rows without four finite measurements have no key and are dropped."""
    return df.filter(all_finite(flowers.MEASUREMENT_COLUMNS)).select(
        *flowers.MEASUREMENT_COLUMNS,
        flowers.LABEL_COLUMN,
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("origin_id"),
    )
