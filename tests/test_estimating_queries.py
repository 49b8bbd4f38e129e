"""Check that approximate and randomized queries stay within their stated error bounds."""

import numpy as np
import pytest

from pergola.domain import wines
from pergola.plans import (
    exploration,
    inputs_sql,
    neighbours,
    neighbours_sql,
    preparation,
    preparation_sql,
)
from tests.support import run_sql, runs

RANK_ERROR = 0.001


def sql_to_pandas(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def filter_finite(column):
    values = column.to_numpy(float)
    return values[np.isfinite(values)]


def quantile_range(values, p):
    """Return the lower and upper bounds for an acceptable estimate of quantile p."""
    error = RANK_ERROR + 2 / len(values)
    return np.quantile(values, np.clip([p - error, p + error], 0, 1))


def ks_distance(sample_a, sample_b):
    """Return the Kolmogorov-Smirnov distance between two samples."""
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


@runs(exploration.approx_quantiles, "medium", "odd")
def test_approx_quantiles_are_within_rank_error(result, data_dir):
    assays = sql_to_pandas(data_dir, "FROM wine_assays")
    assert result.num_rows == len(wines.MEASURES) * len(exploration.PERCENT_POINTS)
    for measure, quantiles in (
        result.to_pandas().sort_values("percent_point").groupby("measure")
    ):
        values = filter_finite(assays[measure])
        assert (
            quantiles.estimate.is_monotonic_increasing
            and (quantiles.n == len(values)).all()
        )
        for rank, estimate in zip(
            quantiles.percent_point / 100 * len(values), quantiles.estimate
        ):
            tolerance = RANK_ERROR * len(values) + 1
            assert (values < estimate).sum() <= rank + tolerance and (
                values <= estimate
            ).sum() >= rank - tolerance


@runs(preparation.approx_outlier_filter, "medium", "odd")
def test_approx_outlier_filter_flags_clear_outliers_and_no_clear_inliers(
    result, data_dir
):
    deduplicated = sql_to_pandas(data_dir, preparation_sql.DROP_INCOMPLETE_DUPLICATES)
    flagged = deduplicated.merge(result.to_pandas(), on="row_id", validate="1:1")
    assert len(flagged) == len(deduplicated) == result.num_rows
    assert (flagged.kept == (flagged.outlier_measures.map(len) == 0)).all()
    for measure in wines.MEASURES:
        values = flagged[measure]
        is_outlier = np.array([measure in names for names in flagged.outlier_measures])
        (q1_low, q1_high), (q3_low, q3_high) = quantile_range(
            values, 0.25
        ), quantile_range(values, 0.75)
        min_margin = 1.5 * (q3_low - q1_high) - 1e-9
        max_margin = 1.5 * (q3_high - q1_low) + 1e-9
        assert not is_outlier[
            values.between(q1_high - min_margin, q3_low + min_margin)
        ].any()
        assert is_outlier[
            ~values.between(q1_low - max_margin, q3_high + max_margin)
        ].all()


@runs(preparation.approx_quantile_bins, "medium", "odd")
def test_approx_bin_edges_are_close_to_exact_quantiles(result, data_dir):
    assays = sql_to_pandas(data_dir, "FROM wine_assays ORDER BY row_id")
    binned = result.sort_by("row_id").to_pandas()
    assert (binned.wine_type == np.where(assays.wine_type == "red", 1, 2)).all()
    for measure in wines.BINNED_COLUMNS:
        is_finite = np.isfinite(assays[measure])
        values = assays[measure][is_finite]
        bins = binned[measure][is_finite]
        assert (binned[measure].notna() == is_finite).all()
        for bin_no, p in enumerate((0.4, 0.6, 0.8), start=1):
            low, high = quantile_range(values, p)
            assert (bins[values <= low] <= bin_no).all() and (
                bins[values > high] > bin_no
            ).all()


@runs(preparation.approx_wine_backfill, "medium")
def test_approx_backfill_is_close_to_exact_backfill(result, data_dir):
    exact = sql_to_pandas(data_dir, preparation_sql.WINE_BACKFILL)
    approximate = result.to_pandas()
    assert sorted(approximate.wine_key) == list(range(len(approximate)))
    assert len(approximate) == pytest.approx(len(exact), rel=0.01)
    for name in wines.FEATURE_COLUMNS:
        assert ks_distance(approximate[name], exact[name]) < 0.02


@runs(exploration.approx_distinct_profile, "medium", "odd", "empty")
def test_approx_distinct_counts_are_within_five_percent(result, data_dir):
    values = sql_to_pandas(data_dir, "FROM wine_assays")[
        list(wines.ASSAY_VALUE_COLUMNS)
    ].replace([np.inf, -np.inf], np.nan)
    assert result.num_rows == 14
    for row in result.to_pylist():
        non_null_rows = (
            values
            if row["column_name"] == "whole_row"
            else values[[row["column_name"]]]
        ).dropna()
        assert row["n"] == len(non_null_rows)
        assert row["n_distinct"] == pytest.approx(
            len(non_null_rows.drop_duplicates()), rel=0.05, abs=min(row["n"], 2)
        )


@runs(exploration.bootstrap_mean_intervals, "small", "odd")
def test_confidence_intervals_match_numpy_bootstrap(result, data_dir):
    values = sql_to_pandas(
        data_dir,
        f"FROM {inputs_sql.finite_values('wine_assays', wines.MEASURES, 'quality,')}",
    )
    groups = values.groupby(["quality", "measure"]).value
    rng = np.random.default_rng(0)
    assert result.num_rows == groups.ngroups
    for row in result.to_pylist():
        group_values = np.sort(groups.get_group((row["quality"], row["measure"])))
        assert (row["n"], row["mean"]) == (
            len(group_values),
            pytest.approx(group_values.mean(), rel=1e-12),
        )
        assert (
            group_values.min() <= row["ci_low"] <= row["ci_high"] <= group_values.max()
        )
        if len(group_values) >= 100:
            bounds = np.quantile(
                rng.choice(group_values, (10_000, len(group_values))).mean(1),
                [0.005, 0.06, 0.94, 0.995],
            )
            assert (
                bounds[0] <= row["ci_low"] <= bounds[1]
                and bounds[2] <= row["ci_high"] <= bounds[3]
            )


@runs(neighbours.approx_nearest_neighbours, "medium", "odd", "empty")
def test_approx_neighbour_distances_are_within_ten_percent(result, data_dir):
    sort_keys = [("arrival_id", "ascending"), ("place", "ascending")]
    exact = (
        run_sql(data_dir, neighbours_sql.FLOWER_NEAREST_NEIGHBOURS)
        .sort_by(sort_keys)
        .to_pandas()
    )
    approximate = result.sort_by(sort_keys).to_pandas()
    assert approximate[["arrival_id", "place"]].equals(exact[["arrival_id", "place"]])
    assert approximate.distance.between(
        exact.distance - 1e-6, 1.1 * exact.distance + 1e-6
    ).all()
    assert not approximate.duplicated(["arrival_id", "row_id"]).any()
