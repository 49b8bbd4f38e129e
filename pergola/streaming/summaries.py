"""Streaming queries that maintain running aggregates. Each returns its target table.

Spark keeps the aggregates in the state store and emits only the rows updated by each micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import DateType

from pergola.domain import wines
from pergola.jobs.monitoring import dated_outcomes
from pergola.operators.evaluation import OUTCOME_COLUMNS, confusion_counts
from pergola.operators.statistics import compute_moments
from pergola.sources.tables import BIGINT, DOUBLE, STRING, build_schema
from pergola.store import FeatureStore, KeyedTable, TableSpec
from pergola.streaming.feeds import Feed, deduplicate_stream, run_stream

DAILY_CONFUSION = TableSpec(
    name="wine_daily_confusion",
    version=1,
    schema=build_schema(
        {"log_day": DateType(), "true_label": BIGINT, "prediction": BIGINT, "n": BIGINT}
    ),
    primary_key=("log_day", *OUTCOME_COLUMNS),
    description="Logged wine predictions per day, label and prediction",
)

ARRIVAL_STATISTICS = TableSpec(
    name="wine_arrival_statistics",
    version=1,
    schema=build_schema(
        {
            "measure": STRING,
            "n": BIGINT,
            **dict.fromkeys(("mean", "min_value", "max_value", "std"), DOUBLE),
        }
    ),
    primary_key=("measure",),
    description="Statistics of all new wines so far",
)


def count_confusion(store: FeatureStore, feed: Feed) -> KeyedTable:
    """Maintain confusion counts by event date over deduplicated wine log entries, however late they arrive."""
    table = store.get_or_create_table(DAILY_CONFUSION)
    counts_df = confusion_counts(
        deduplicate_stream(dated_outcomes(feed.read(store.spark)), "entry_id"),
        ["log_day"],
    )
    run_stream(
        store,
        "wine_confusion",
        feed,
        counts_df,
        table,
        partial(table.upsert, distinct_keys=True),
        "update",
    )
    return table


def track_statistics(store: FeatureStore, feed: Feed) -> KeyedTable:
    """Maintain running statistics for each measure over all deduplicated wine arrivals."""
    table = store.get_or_create_table(ARRIVAL_STATISTICS)
    arrivals_df = feed.read(store.spark).select("arrival_id", *wines.MEASURES)
    stats_df = compute_moments(
        deduplicate_stream(arrivals_df, "arrival_id"), wines.MEASURES
    )
    run_stream(
        store,
        "wine_statistics",
        feed,
        stats_df,
        table,
        partial(table.upsert, distinct_keys=True),
        "update",
    )
    return table
