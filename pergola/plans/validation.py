"""Validation of tables and inserts against range rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.domain import wines
from pergola.jobs import flower_features, wine_backfill
from pergola.jobs.definitions import FLOWER_RULES, WINE_FEATURES
from pergola.operators import expectations
from pergola.plans.inputs import is_first_load
from pergola.runtime import concurrently
from pergola.sources.tables import read_deduplicated, read_table
from pergola.store import FeatureStore

INTAKE_SUITE = "intake"


def flower_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the flower history against the four range rules and return one result per rule."""
    return expectations.check(
        read_table(spark, data_dir, "flower_history"), FLOWER_RULES
    )


def rule_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the new wines against every stored rule and suite."""
    arrivals = read_deduplicated(spark, data_dir, "wine_arrivals")
    return expectations.validate_with_rule_table(
        arrivals, read_table(spark, data_dir, "range_rules"), wines.MEASURES
    )


def derived_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive strict rules from the feature table's initial load and validate all later writes."""
    writes = read_table(spark, data_dir, "wine_feature_writes")
    in_initial_load = is_first_load(writes)
    table = FeatureStore.scratch(spark).get_or_create_table(WINE_FEATURES)
    table.upsert(writes.filter(in_initial_load))
    wine_backfill.attach_bin_range_rules(table, writes.filter(in_initial_load))
    return expectations.check(
        writes.filter(~in_initial_load), table.rules, bound_type="bigint"
    ).drop("n_missing")


def strict_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new flower batches into an empty table with strict validation; report why each passed or failed."""
    store = FeatureStore.scratch(spark)
    flower_features.create_table(store)
    return flower_features.upsert_valid_batches(
        store, read_table(spark, data_dir, "flower_arrivals")
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw wines that pass the intake suite and quarantine the rest with their rule violations."""
    assays = read_table(spark, data_dir, "wine_assays")
    suite = read_table(spark, data_dir, "range_rules").filter(
        F.col("suite_name") == INTAKE_SUITE
    )
    valid_df, invalid_df = expectations.quarantine(
        assays, suite, wines.MEASURES, "row_id"
    )

    store = FeatureStore.scratch(spark)
    concurrently(
        spark,
        lambda: store.publish("accepted_wines", valid_df),
        lambda: store.publish("quarantined_wines", invalid_df),
    )
    accepted_df = store.report("accepted_wines").select(
        "row_id",
        F.lit("accepted").alias("destination"),
        F.array().cast("array<bigint>").alias("broken_rules"),
    )
    return accepted_df.union(
        store.report("quarantined_wines").select(
            "row_id", F.lit("quarantine"), "broken_rules"
        )
    )
