"""Backfill the wine samples and feature tables from raw historical data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.domain import wines
from pergola.functions.numeric import all_finite
from pergola.jobs.csv_history import load_csv
from pergola.jobs.definitions import HISTORY, PANEL, WINE_FEATURES, WINE_SAMPLES
from pergola.operators.binning import CutPoints, bin_of, code_of, fit_cut_points
from pergola.operators.cleaning import (
    Fence,
    deduplicate_complete_rows,
    fit_fences,
    is_outlier,
)
from pergola.operators.expectations import rules_from_data
from pergola.operators.numbering import add_row_numbers
from pergola.operators.profile import content_digest
from pergola.runtime import checkpoint, concurrently
from pergola.sources.tables import SCHEMAS
from pergola.store import FeatureStore, KeyedTable
from pergola.store.tables import STRICT

FENCES = "wine_fences"
CUT_POINTS = "wine_cut_points"
BACKFILLED = "wine_backfilled"


class ChangedHistoryError(ValueError):
    """Raised when a backfill differs from the stored one and would reassign existing keys to other wines."""


def run(store: FeatureStore, history: DataFrame, exact: bool = True) -> None:
    """Clean the historical data, assign keys, and store the samples, statistics, cut points and features.

    With ``exact=False``, outlier fences and cut points use approximate quantiles, which saves two passes. These
    vary slightly between runs, so rerunning a backfill reuses its saved values to keep rows and keys stable.
    A different backfill is rejected once the tables contain data, because models and logs reference their keys.
    """
    deduped_df = checkpoint(distinct_wines(history).drop("n_copies"))
    fingerprint = {"history": content_digest(deduped_df), "exact": exact}
    is_new = not store.has_value(BACKFILLED) or store.value(BACKFILLED) != fingerprint
    if is_new:
        _reset_incomplete_backfill(store)

    samples = deduped_df.filter(
        ~is_outlier(
            fit_and_save_fences(store, deduped_df, exact)
            if is_new
            else load_fences(store)
        )
    )
    keyed_df, cut_points, _ = concurrently(
        store.spark,
        lambda: assign_keys(samples),
        lambda: (
            fit_and_save_cut_points(store, samples, exact)
            if is_new
            else load_cut_points(store)
        ),
        lambda: save_statistics(store, samples),
    )
    store.save_value(BACKFILLED, fingerprint)
    features = encode(
        keyed_df, cut_points, keep=[wines.KEY_COLUMN, wines.LABEL, "row_id"]
    ).withColumns({"label_source": F.lit(PANEL), "origin": F.lit(HISTORY)})
    feature_table = store.get_or_create_table(WINE_FEATURES)
    concurrently(
        store.spark,
        lambda: upsert_samples(store, keyed_df),
        lambda: feature_table.upsert(
            features.withColumnRenamed("row_id", "origin_id"), distinct_keys=True
        ),
    )


def attach_bin_range_rules(feature_table: KeyedTable, baseline_df: DataFrame) -> None:
    """Attach strict validation rules that limit the feature table to the bin ranges in its initial load."""
    feature_table.save_rules(rules_from_data(baseline_df, wines.BINNED_COLUMNS), STRICT)


def read_history_csv(store: FeatureStore, path: str) -> DataFrame:
    """Read wine CSV files with headers as input for :func:`run`, quarantining malformed records."""
    return load_csv(
        store, path, "malformed_wine_records", wines.CSV_HEADERS, SCHEMAS["wine_assays"]
    )


def distinct_wines(history: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate complete wine records, keeping the first of each with its occurrence count in ``n_copies``."""
    return deduplicate_complete_rows(
        history, wines.ASSAY_VALUE_COLUMNS, "row_id", carry
    )


def clean_samples(history: DataFrame) -> DataFrame:
    """Return complete, deduplicated wine records with every measurement strictly inside its outlier fences."""
    deduped_df = checkpoint(distinct_wines(history).drop("n_copies"))
    return deduped_df.filter(~is_outlier(fit_fences(deduped_df, wines.MEASURES)))


def assign_keys(samples: DataFrame) -> DataFrame:
    """Assign consecutive surrogate keys in source order, starting at 0."""
    return add_row_numbers(samples, ["row_id"], wines.KEY_COLUMN)


def upsert_samples(store: FeatureStore, keyed_df: DataFrame) -> KeyedTable:
    """Upsert the keyed, unbinned measurements into the samples table."""
    table = store.get_or_create_table(WINE_SAMPLES)
    table.upsert(keyed_df.select(*WINE_SAMPLES.schema.names), distinct_keys=True)
    return table


def save_statistics(store: FeatureStore, samples: DataFrame) -> None:
    """Save summary statistics for each measurement, used later to generate synthetic wines."""
    store.save_statistics(
        WINE_SAMPLES.name, samples.select(*wines.MEASURES), WINE_SAMPLES.version
    )


def fit_and_save_fences(
    store: FeatureStore, deduped_df: DataFrame, exact: bool = True
) -> list[Fence]:
    """Fit and save the outlier fences."""
    store.save_value(
        FENCES, list(map(asdict, fit_fences(deduped_df, wines.MEASURES, exact)))
    )
    return load_fences(store)


def load_fences(store: FeatureStore) -> list[Fence]:
    return [Fence(**fence) for fence in store.value(FENCES)]


def fit_and_save_cut_points(
    store: FeatureStore, samples: DataFrame, exact: bool = True
) -> CutPoints:
    """Fit and save the cut points, then read them back so they match what downstream jobs will load."""
    store.save_value(CUT_POINTS, fit_cut_points(samples, wines.BINNED_COLUMNS, exact))
    return store.value(CUT_POINTS)


def load_cut_points(store: FeatureStore) -> CutPoints:
    """Load the saved cut points, or fit them on the samples table and save them if none exist."""
    if store.has_value(CUT_POINTS):
        return store.value(CUT_POINTS)
    return fit_and_save_cut_points(
        store, store.table(WINE_SAMPLES.name, WINE_SAMPLES.version).read()
    )


def encode(
    raw_wines: DataFrame, cut_points: CutPoints, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and the eleven encoded features. Shared by training, scoring and streaming."""
    return raw_wines.select(
        *keep,
        code_of(wines.TYPE_COLUMN, wines.TYPE_CODES, wines.OTHER_TYPE_CODE),
        *(bin_of(col_name, cut_points) for col_name in wines.BINNED_COLUMNS),
    )


def encode_complete(
    raw_wines: DataFrame, cut_points: CutPoints, keep: Sequence[str]
) -> DataFrame:
    """Apply :func:`encode` to rows whose binned columns are all finite. Returns no rows if ``cut_points`` is empty."""
    return encode(
        raw_wines.filter(all_finite(wines.BINNED_COLUMNS) & F.lit(bool(cut_points))),
        cut_points,
        keep,
    )


def _reset_incomplete_backfill(store: FeatureStore) -> None:
    """Clear the fingerprint of a backfill that stopped before writing any rows, or raise if the tables have data."""
    if not all(
        store.get_or_create_table(spec).read().isEmpty()
        for spec in (WINE_SAMPLES, WINE_FEATURES)
    ):
        raise ChangedHistoryError(
            f"{store.root} holds wines of another history or precision. Backfill this one into a new store."
        )
    store.save_value(BACKFILLED, None)
