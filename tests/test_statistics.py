import numpy as np
import pytest

from pergola.operators.bootstrap import mean_intervals
from pergola.operators.distributions import (
    automatic_bin_count,
    box_plot_statistics,
    density_curves,
    histograms,
    pair_grid,
)
from pergola.operators.statistics import (
    find_strongest_correlations,
    compute_correlations,
    compute_cumulative_moments,
    describe,
    compute_moments,
)
from pergola.operators.synthetic import sample_from_class_bounds, sample_from_statistics
from pergola.sources.literal import create_literal_df
from tests.support import NAN, create_single_column_df, collect_sorted_rows


def test_describe_keeps_a_row_for_an_empty_column(spark):
    df = create_literal_df(
        spark, [(1, None), (2, NAN), (4, None), (None, None)], "a int, b double"
    )
    populated_stats, empty_stats = collect_sorted_rows(describe(df, ["a", "b"]))
    assert populated_stats == pytest.approx(
        ("a", 3, 7 / 3, 1.5275252316519465, 1, 1.5, 2, 3, 4)
    )
    assert empty_stats == ("b", 0, *[None] * 7)


def test_std_is_zero_for_constant_values_and_null_for_single_value(spark):
    assert (
        compute_moments(
            create_single_column_df(spark, [0.1] * 23).repartition(5), ["v"]
        )
        .first()
        .std
        == 0
    )
    assert (
        compute_moments(create_single_column_df(spark, [0.1]), ["v"]).first().std
        is None
    )


def test_correlation_excludes_missing_values_pairwise(spark):
    rows = [(1, 2, 0.1), (2, 4, 0.1), (3, None, 0.1), (None, 9, 0.7), (4, 7, 0.1)]
    df = create_literal_df(spark, rows, "a double, b double, c double")
    actual = {
        (a, b): (n, r)
        for a, b, n, r in compute_correlations(df, ["a", "b", "c"]).collect()
    }
    assert actual["a", "b"] == actual["b", "a"] == (3, pytest.approx(0.997176465))
    assert actual["a", "a"] == (4, 1.0)
    assert actual["a", "c"] == (4, None)


def test_strongest_correlations_break_ties_by_name_and_skip_undefined(spark):
    rows = [(x, -x, 2 * x, 5, x % 2) for x in range(4)]
    df = create_literal_df(spark, rows, "a int, b int, c int, flat int, label int")
    assert collect_sorted_rows(
        find_strongest_correlations(df, ["c", "b", "a", "flat"], "label"),
        "measure",
        "partner",
    ) == [
        ("a", "b"),
        ("b", "a"),
        ("c", "a"),
        ("flat", None),
    ]


def test_cumulative_std_is_numerically_stable_with_large_mean(spark):
    values = 1e9 + np.random.default_rng(0).random(40)
    rows = [
        (0, None),
        *((1 + 2 * (i // 10), value) for i, value in enumerate(values)),
        (2, NAN),
    ]
    df = create_literal_df(spark, rows, "day int, v double")
    actual = collect_sorted_rows(
        compute_cumulative_moments(df, ["v"], "day"), "day", "n", "std"
    )
    assert [n for _, n, _ in actual] == [0, 10, 10, 20, 30, 40] and actual[0][2] is None
    for _, n, std in actual[1:]:
        assert std == pytest.approx(values[:n].std(ddof=1), rel=1e-5)


def test_box_plot_fences_are_inclusive(spark):
    assert collect_sorted_rows(
        box_plot_statistics(create_single_column_df(spark, [1, 2, 3, 4, 7]), ["v"])
    ) == [("v", 2, 3, 4, 1, 7, 0, 0)]


def test_histogram_includes_maximum_in_last_bin(spark):
    actual = collect_sorted_rows(
        histograms(create_single_column_df(spark, range(8)), ["v"]),
        "bin",
        "n_bins",
        "lower_edge",
        "n",
    )
    assert actual == [(1, 4, 0, 2), (2, 4, 1.75, 2), (3, 4, 3.5, 2), (4, 4, 5.25, 2)]
    assert collect_sorted_rows(
        histograms(create_single_column_df(spark, [3, 3]), ["v"]), "bin", "n_bins", "n"
    ) == [(1, 1, 2)]


def test_long_tails_get_more_bins():
    assert (
        automatic_bin_count(1024, extent=1, iqr=0)
        == automatic_bin_count(1024, extent=1, iqr=1)
        == 11
    )
    assert automatic_bin_count(1024, extent=100, iqr=1) == 504


def test_constant_measure_has_one_grid_cell(spark):
    rows = [(0, 5, "x"), (10, 5, "x"), (5, 5, None), (NAN, 5, "x")]
    df = create_literal_df(spark, rows, "a double, b double, c string")
    assert collect_sorted_rows(
        pair_grid(df, ["a", "b"], "c"), "cell_a", "cell_b", "n"
    ) == [(1, 1, 1), (100, 1, 1)]


def test_density_requires_two_distinct_values_and_integrates_to_one(spark):
    rows = [
        ("flat", 1.0),
        ("flat", 1.0),
        *(("bell", value) for value in np.random.default_rng(0).normal(size=300)),
    ]
    curve = (
        density_curves(create_literal_df(spark, rows, "c string, v double"), ["v"], "c")
        .orderBy("point_no")
        .toPandas()
    )
    assert list(curve.c) == ["bell"] * 100
    assert curve.estimate.sum() * (curve.x[1] - curve.x[0]) == pytest.approx(
        1, abs=0.005
    )


def test_bootstrap_intervals_depend_on_seed_not_partitioning(spark, many_partitions):
    df = spark.range(3000).selectExpr("id % 2 AS c", "sqrt(id) AS v")

    def compute_lower_bounds(partitions, seed):
        return np.array(
            collect_sorted_rows(
                mean_intervals(df.repartition(partitions), ["v"], "c", seed=seed),
                "c",
                "ci_low",
            )
        )

    baseline = compute_lower_bounds(1, seed=1)
    assert baseline == pytest.approx(compute_lower_bounds(7, seed=1), rel=1e-12)
    assert baseline != pytest.approx(compute_lower_bounds(7, seed=2), rel=1e-12)


def test_class_bounds_may_be_given_in_either_order(spark):
    sampled_df = sample_from_class_bounds(
        spark.range(300), "id", {"a": [(1, 2)], "b": [(9, 8)]}, ["v"], "label", seed=1
    )
    assert {(row.label, int(row.v)) for row in sampled_df.collect()} == {
        ("a", 1),
        ("b", 8),
    }


def test_sampling_returns_null_for_zero_mean_or_null_std(spark):
    base_stats = {"mean": 2.0, "std": 1.0, "min_value": 0.0, "max_value": 4.0}
    statistics = {
        "usual": base_stats,
        "centred": {**base_stats, "mean": 0.0},
        "single": {**base_stats, "std": None},
    }
    row = sample_from_statistics(spark.range(1), "id", statistics, seed=1).first()
    assert row.usual >= 0 and row.centred is None and row.single is None
