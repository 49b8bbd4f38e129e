import pytest

from pergola.operators import expectations
from pergola.operators.expectations import RangeRule, ValidationError
from pergola.sources.literal import create_literal_df
from tests.support import INF, NAN, create_single_column_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("low", "high", "n_failed"),
    [
        (0.5, 300.0, 2),
        (None, 300.0, 2),
        (0.5, NAN, 0),
        (None, None, 0),
        (300.0, 0.5, 4),
    ],
)
def test_bounds_are_inclusive_and_missing_values_are_ignored(
    spark, low, high, n_failed
):
    report_df = expectations.check(
        create_single_column_df(spark, [0.5, 300, 301, INF, None, NAN]),
        [RangeRule("v", low, high)],
    )
    assert collect_sorted_rows(
        report_df, "n_checked", "n_missing", "n_failed", "success"
    ) == [(4, 2, n_failed, n_failed == 0)]


def test_inferred_rules_accept_observed_range(spark):
    df = create_literal_df(
        spark, [(1, NAN, None), (4, 2.5, None)], "a bigint, b double, c bigint"
    )
    rules = expectations.rules_from_data(df, df.columns)
    assert rules == [RangeRule("a", 1, 4), RangeRule("b", 2.5, 2.5), RangeRule("c")]
    expectations.enforce_rules(df, rules)


def test_validation_error_describes_failed_rule(spark):
    with pytest.raises(ValidationError, match=r"2 values of v lie outside \[0, 1\]"):
        expectations.enforce_rules(
            create_single_column_df(spark, [-1, 1, 2]), [RangeRule("v", 0, 1)]
        )


def test_invalid_row_rejects_only_its_own_batch(spark):
    df = create_literal_df(
        spark, [(1, 0, 0), (1, 5, 5), (2, 0, None)], "batch int, b double, a double"
    )
    validation_df = expectations.validate_batches(
        df, [RangeRule("b", 0, 1), RangeRule("a", 0, 1)], "batch"
    )
    assert collect_sorted_rows(validation_df) == [
        (1, 2, 1, ["a", "b"], False),
        (2, 1, 0, [], True),
    ]


def create_rule_table(spark, rules):
    return create_literal_df(
        spark,
        rules,
        "rule_id bigint, column_name string, min_value double, max_value double",
    )


def test_quarantine_splits_valid_and_invalid_rows(spark):
    df = create_literal_df(spark, list(enumerate([None, 1, 2, 9])), "id int, v double")
    rules_df = create_rule_table(
        spark,
        [(1, "v", 0, 1), (2, " v ", None, 5), (3, "unknown", 7, 7), (4, "v", NAN, NAN)],
    )
    valid_df, invalid_df = expectations.quarantine(df, rules_df, ["v"], "id")
    assert (
        collect_sorted_rows(valid_df, "v"),
        collect_sorted_rows(invalid_df, "v", "broken_rules"),
    ) == ([(None,), (1,)], [(2, [1]), (9, [1, 2])])
    assert expectations.quarantine(df, create_rule_table(spark, []), ["v"], "id")[
        1
    ].isEmpty()


def test_quarantine_supports_more_than_1000_rules(spark):
    df = create_literal_df(spark, [(1, -1), (2, 2.5), (3, 5000)], "id int, v double")
    _, invalid_df = expectations.quarantine(
        df,
        create_rule_table(spark, [(i, "v", None, i) for i in range(1001)]),
        ["v"],
        "id",
    )
    assert collect_sorted_rows(invalid_df, "id", "broken_rules") == [
        (2, [0, 1, 2]),
        (3, list(range(1001))),
    ]
