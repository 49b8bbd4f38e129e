"""Streaming queries that keep the feature tables up to date. Each returns its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from pergola.domain import flowers, wines
from pergola.jobs import flower_features
from pergola.jobs.definitions import ARRIVAL, MODEL, WINE_FEATURES
from pergola.jobs.wine_backfill import encode_complete, load_cut_points
from pergola.operators.expectations import RangeRule
from pergola.operators.numbering import add_row_numbers
from pergola.runtime import checkpoint
from pergola.sources.tables import SCHEMAS, STRING
from pergola.store import FeatureStore, KeyedTable, TableSpec
from pergola.store.tables import StreamBatch
from pergola.streaming.feeds import Feed, deduplicate_stream, run_stream

QUARANTINED_FLOWERS = TableSpec(
    name="quarantined_flowers",
    version=1,
    schema=StructType(
        [*SCHEMAS["flower_arrivals"], StructField("reasons", ArrayType(STRING))]
    ),
    primary_key=("arrival_id",),
    description="New flowers with a measure that is missing or out of range",
)


def add_wine_arrivals(store: FeatureStore, feed: Feed) -> KeyedTable:
    """Bin complete wine arrivals using the saved cut points, deduplicate, and append with new surrogate keys."""
    table = store.get_or_create_table(WINE_FEATURES)
    arrivals_df = feed.read(store.spark).withColumnRenamed("arrival_id", "origin_id")
    deduped_df = deduplicate_stream(
        encode_complete(arrivals_df, load_cut_points(store), keep=["origin_id"]),
        "origin_id",
    )

    # The deduplication state covers only this stream's rows, not those written by the daily job.
    is_from_daily_job = (F.col("origin") == ARRIVAL) & (F.col("label_source") == MODEL)
    existing_ids_df = checkpoint(
        table.read().filter(is_from_daily_job).select("origin_id")
    )

    def write_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        new_df = checkpoint(batch_df).join(existing_ids_df, "origin_id", "left_anti")
        keyed_df = add_row_numbers(
            new_df,
            ["origin_id"],
            wines.KEY_COLUMN,
            start=table.next_number(wines.KEY_COLUMN),
        )
        table.append(
            keyed_df.withColumns(
                {"origin": F.lit(ARRIVAL), "written_at": F.current_timestamp()}
            ),
            batch,
        )

    run_stream(store, "wine_arrivals", feed, deduped_df, table, write_batch)
    return table


def apply_wine_writes(store: FeatureStore, feed: Feed) -> KeyedTable:
    """Upsert feature writes. The table resolves their order, so late data needs no state or watermark."""
    table = store.get_or_create_table(WINE_FEATURES)
    run_stream(store, "wine_writes", feed, feed.read(store.spark), table, table.upsert)
    return table


def add_flower_arrivals(store: FeatureStore, feed: Feed) -> KeyedTable:
    """Validate each flower against the table's rules, upserting valid rows and quarantining the rest."""
    table = flower_features.create_table(store)
    quarantine_table = store.get_or_create_table(QUARANTINED_FLOWERS)
    missing_checks = [
        F.when(~F.expr(RangeRule(name).checked_sql), f"{name} missing")
        for name in flowers.MEASUREMENT_COLUMNS
    ]
    range_checks = [
        F.when(F.expr(rule.broken_sql), f"{rule.column} out of range")
        for rule in table.rules
    ]
    checked_df = feed.read(store.spark).withColumn(
        "reasons", F.array_compact(F.array(*missing_checks, *range_checks))
    )

    def write_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        # Write the flower table last: once it commits the batch, any replay of the batch is skipped.
        quarantine_table.upsert(batch_df.filter("size(reasons) > 0"), batch)
        valid_df = flower_features.to_table_schema(
            batch_df.filter("size(reasons) = 0"), ARRIVAL, "arrival_id"
        )
        table.upsert(valid_df, batch, validate=False)

    run_stream(store, "flower_arrivals", feed, checked_df, table, write_batch)
    return table
