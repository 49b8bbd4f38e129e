import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pergola.operators.cells import apply_by_cell
from pergola.operators.joins import join_null_safe, lookup
from pergola.operators.latest import (
    get_top_n_rows,
    get_head_and_tail,
    get_latest_per_key,
)
from pergola.operators.numbering import (
    add_row_numbers,
    number_within_groups,
    add_running_totals,
)
from pergola.operators.splitting import (
    assign_folds,
    assign_split,
    split_features_and_labels,
)
from pergola.sources.literal import create_literal_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

N = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(N).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, 1, 1, 1, rng.randrange(50)]), i * 2**33)
        for i in range(-500, 500)
    ]
    df = create_literal_df(spark, rows, "time int, id bigint").repartition(partitions)
    numbered_df = add_row_numbers(
        df, [F.asc_nulls_last("time"), "id"], "key", start=2**40
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert collect_sorted_rows(numbered_df, "key", "time", "id") == [
        (2**40 + i, *row) for i, row in enumerate(sorted_rows)
    ]


def test_row_numbering_splits_skewed_leading_sort_key(skewed):
    assert max_partition_size(add_row_numbers(skewed, ["key", "id"], "no")) < N / 4


def test_group_row_numbers_match_window_function(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id", F.row_number().over(window.orderBy("id")) - 1, F.count("*").over(window)
    )
    actual_df = number_within_groups(skewed, ["key"], ["id"]).select(
        "id", "position", "group_size"
    )
    assert actual_df.count() == N and actual_df.exceptAll(expected_df).isEmpty()


def test_running_totals_match_window_function(skewed):
    weighted_df = skewed.withColumn("w", F.col("id") % 5)
    window = Window.partitionBy("key")
    expected_df = weighted_df.select(
        "id",
        F.sum("w").over(window.orderBy("id")) - F.col("w"),
        F.sum("w").over(window),
    )
    actual_df = add_running_totals(weighted_df, ["key"], ["id"], "w").select(
        "id", "before", "total"
    )
    assert actual_df.count() == N and actual_df.exceptAll(expected_df).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_join_and_distributes_hot_keys(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 10 AS value")
    actual_df = lookup(skewed, lookup_df, ["key"], ["id"], how, hot_key_rows=1000)
    expected_df = skewed.join(lookup_df, "key", how)
    assert (
        actual_df.count() == expected_df.count()
        and actual_df.exceptAll(expected_df).isEmpty()
    )
    assert max_partition_size(actual_df) < N / 4 < max_partition_size(expected_df)


def test_null_safe_join_matches_null_keys(spark):
    left = create_literal_df(spark, [(None, 1), (2, 2), (3, 3)], "g int, a int")
    right = create_literal_df(spark, [(None, 10), (2, 20)], "g int, b int")
    assert collect_sorted_rows(join_null_safe(left, right, ["g"], "left")) == [
        (None, 1, 10),
        (2, 2, 20),
        (3, 3, None),
    ]


def test_skewed_cell_is_split_and_each_task_gets_the_full_model_cell(spark):
    df = spark.range(9000).selectExpr("id", "IF(id < 8000, 0, 1) AS cell")
    model_df = spark.range(30).selectExpr("id % 3 AS cell")
    schema = (
        spark.range(0).selectExpr("id AS n_rows", "id AS n_model").schema.toNullable()
    )

    def count_inputs(rows, cell):
        return rows.from_pydict({"n_rows": [len(rows)], "n_model": [len(cell)]})

    calls = apply_by_cell(
        df, model_df, count_inputs, schema, max_task_rows=1000
    ).collect()
    assert sum(call.n_rows for call in calls) == 9000
    assert max(call.n_rows for call in calls) < 1200 and {
        call.n_model for call in calls
    } == {10}


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        (1, 1, 9, "old"),
        (1, 2, 1, "tied"),
        (1, 2, 2, None),
        (2, None, 5, "undated"),
        (2, 0, 1, "dated"),
    ]
    df = create_literal_df(spark, rows, "key int, time int, id int, text string")
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], ["time", "id"])) == [
        (1, 2, 2, None),
        (2, 0, 1, "dated"),
    ]


def test_head_and_tail_of_a_short_table_overlap(spark):
    assert collect_sorted_rows(get_head_and_tail(spark.range(3), ["id"], n=2)) == [
        ("head", 1, 0),
        ("head", 2, 1),
        ("tail", 1, 1),
        ("tail", 2, 2),
    ]
    assert collect_sorted_rows(
        get_top_n_rows(spark.range(2), ["id"], n=4, descending=True)
    ) == [(1, 1), (2, 0)]


def test_split_assignment_is_stable_when_keys_are_added(spark):
    small_rows, large_rows = (
        collect_sorted_rows(assign_split(spark.range(n), ["id"]))
        for n in (1000, 10_000)
    )
    assert large_rows[:1000] == small_rows
    assert abs(sum(split == "test" for _, split in large_rows) - 2000) < 200


def test_split_features_and_labels_align_by_key(spark):
    df = assign_split(
        spark.range(100).selectExpr("id", "id * 2 AS x", "id % 2 AS y"), ["id"]
    )
    splits = split_features_and_labels(df, ["id"], ["x"], ["y"])
    assert (splits.train_features.columns, splits.test_labels.columns) == (
        ["id", "x"],
        ["id", "y"],
    )
    assert collect_sorted_rows(splits.test_features, "id") == collect_sorted_rows(
        splits.test_labels, "id"
    )
    assert splits.train_labels.count() + splits.test_labels.count() == 100


def test_folds_are_stratified_and_contiguous(spark):
    df = spark.range(9).selectExpr("id", "IF(id < 7, 'common', 'rare') AS label")
    folds = collect_sorted_rows(assign_folds(df, "label", ["id"]), "id", "fold")
    assert [fold for _, fold in folds] == [1, 1, 1, 2, 2, 3, 3, 1, 2]
