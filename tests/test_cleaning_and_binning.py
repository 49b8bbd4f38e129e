import pytest
from pergola.operators.cleaning import (
    fence_report,
    deduplicate_complete_rows,
    fit_fences,
    is_outlier,
)
from pergola.operators.columns import conform_to_schema, drop_columns, numeric_columns
from pergola.sources.literal import create_literal_df
from pergola.sources.tables import BIGINT, STRING, build_schema
from tests.support import NAN, create_single_column_df, collect_sorted_rows


def collect_values(df):
    return [row[0] for row in df.collect()]


def test_deduplication_keeps_first_complete_row(spark):
    rows = [
        (3, "x", "", 1.0),
        (1, None, "", 1.0),
        (2, "y", "a", NAN),
        (4, "y", None, 2.0),
        (5, "y", " ", 1.0),
    ]
    df = create_literal_df(spark, rows, "id int, owner string, kind string, v double")
    deduplicated_df = deduplicate_complete_rows(
        df, ["kind", "v"], "id", carry=["owner"]
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, None, "", 1.0, 2),
        (5, "y", " ", 1.0, 1),
    ]


def test_value_equal_to_iqr_fence_is_outlier(spark):
    df = create_single_column_df(spark, [1, 2, 3, 4, 7])
    fences = fit_fences(df, ["v"])
    assert collect_sorted_rows(fence_report(df, fences)) == [
        ("v", 2.0, 4.0, -1.0, 7.0, 0, 1, 1)
    ]
    assert collect_values(df.filter(~is_outlier(fences))) == [1, 2, 3, 4]


def test_zero_iqr_rejects_all_rows_unless_skipped(spark):
    df = create_single_column_df(spark, [5, 5, 5, 5, 9])
    assert df.filter(~is_outlier(fit_fences(df, ["v"]))).isEmpty()
    assert df.filter(~is_outlier(fit_fences(df, ["v"], skip_flat=True))).count() == 5


def test_conform_to_schema_casts_types_adds_missing_and_rejects_unknown_columns(spark):
    df = create_single_column_df(spark, [2.9, -2.9, None])
    assert conform_to_schema(
        df, build_schema({"note": STRING, "v": BIGINT})
    ).collect() == [(None, 2), (None, -2), (None, None)]
    with pytest.raises(ValueError, match="Unknown columns"):
        conform_to_schema(df, build_schema({"other": BIGINT}))


def test_numeric_columns_selects_by_type_and_drop_columns_rejects_unknown_names(spark):
    df = create_literal_df(spark, [], "a string, b double, c bigint")
    assert numeric_columns(df) == drop_columns(df, ["a"]).columns == ["b", "c"]
    with pytest.raises(ValueError, match="'d'"):
        drop_columns(df, ["d"])
