import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pergola.operators import quantiles
from pergola.operators.quantiles import exact_quantiles, compute_grouped_quantiles
from pergola.sources.literal import create_literal_df
from tests.support import INF, NAN, create_single_column_df

PROBABILITIES = (0.0, 0.2, 0.25, 0.5, 0.75, 0.999, 1.0)


def reference_quantiles(values, probabilities=PROBABILITIES):
    sorted_values = sorted(
        value for value in values if value is not None and math.isfinite(value)
    )
    result = []
    for p in probabilities:
        position = p * (len(sorted_values) - 1)
        lower = sorted_values[math.floor(position)]
        upper = sorted_values[math.ceil(position)]
        result.append(lower + (position - math.floor(position)) * (upper - lower))
    return tuple(result)


@pytest.fixture(scope="module")
def awkward_columns():
    rng, n = np.random.default_rng(1), 30_000
    return {
        "smooth": rng.normal(size=n),
        "rounded": rng.normal(size=n).round(1),
        "one_hot_value": np.where(rng.random(n) < 1 / 3, 0.25, rng.random(n)),
        "crowded": 1e9 + rng.random(n) * 1e-4,
        "wide": rng.choice([-1, 1], n) * 10 ** rng.uniform(-200, 200, n),
        "ascending": np.arange(n, dtype=float),
        "sparse": np.where(rng.random(n) < 0.001, rng.random(n), NAN),
    }


@pytest.fixture(scope="module")
def awkward_table(spark, awkward_columns):
    rows = np.column_stack(list(awkward_columns.values())).tolist()
    return create_literal_df(
        spark, rows, ", ".join(f"{name} double" for name in awkward_columns)
    ).checkpoint()


def test_quartiles_are_interpolated_over_finite_values(spark):
    df = create_single_column_df(spark, [4, None, 1, NAN, 2, INF, -INF])
    assert exact_quantiles(df, ["v"], (0.75, 0.25, 0.5)) == {"v": (3.0, 1.5, 2.0)}


def test_column_without_finite_values_has_no_quantiles(spark):
    assert (
        exact_quantiles(
            create_single_column_df(spark, [None, NAN]), ["v"], PROBABILITIES
        )
        == {}
    )
    assert (
        exact_quantiles(create_single_column_df(spark, []), ["v"], PROBABILITIES) == {}
    )


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.sampled_from([0.1, 0.2, -0.0]),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_reference_on_small_inputs(spark, values):
    assert exact_quantiles(
        create_single_column_df(spark, values), ["v"], PROBABILITIES
    ) == {"v": reference_quantiles(values)}


@pytest.mark.parametrize(
    "max_collected_runs",
    [quantiles.MAX_COLLECTED_RUNS, 0],
    ids=["collected", "distributed"],
)
def test_exact_quantiles_match_reference_on_large_inputs(
    awkward_table, awkward_columns, many_partitions, max_collected_runs
):
    actual = exact_quantiles(
        awkward_table, list(awkward_columns), PROBABILITIES, max_collected_runs
    )
    assert actual == {
        name: reference_quantiles(values) for name, values in awkward_columns.items()
    }


def test_approximate_quantiles_stay_within_rank_error(awkward_table, awkward_columns):
    actual = quantiles.approximate_quantiles(
        awkward_table, list(awkward_columns), PROBABILITIES
    )
    for name, values in awkward_columns.items():
        sorted_values = np.sort(values[np.isfinite(values)])
        ranks = np.array(PROBABILITIES) * len(sorted_values)
        tolerance = quantiles.SKETCH_ERROR * len(sorted_values) + 1
        assert (
            np.searchsorted(sorted_values, actual[name], "left") <= ranks + tolerance
        ).all()
        assert (
            np.searchsorted(sorted_values, actual[name], "right") >= ranks - tolerance
        ).all()


def test_exact_quantiles_tolerate_inaccurate_sketch(spark, monkeypatch):
    monkeypatch.setattr(
        quantiles,
        "approximate_quantiles",
        lambda df, columns, probabilities: {"v": (90.0, 95.0)},
    )
    assert exact_quantiles(
        create_single_column_df(spark, range(100)), ["v"], (0.5,)
    ) == {"v": (49.5,)}


@pytest.mark.parametrize(
    "small_group_rows", [0, 500, 10_000], ids=["all large", "mixed", "all small"]
)
def test_grouped_quantiles_match_reference(spark, many_partitions, small_group_rows):
    rng = np.random.default_rng(2)
    groups = rng.choice([None] * 100 + [0] * 300 + list(range(200)), 6000).tolist()
    rows = list(zip(groups, rng.normal(size=6000).round(3).tolist()))
    df = create_literal_df(spark, rows, "g int, v double")
    actual = compute_grouped_quantiles(
        df, ["v"], ["g"], PROBABILITIES, small_group_rows
    ).collect()
    assert {row.g: (row.n, tuple(row.quantiles)) for row in actual} == {
        group: (
            groups.count(group),
            reference_quantiles([v for g, v in rows if g == group]),
        )
        for group in set(groups)
    }
