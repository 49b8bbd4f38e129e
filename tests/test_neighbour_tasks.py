"""Tests that the neighbour search bounds the rows per task and minimises shuffled data."""

import numpy as np
import pytest
from pergola.models import neighbours
from pergola.models.neighbours import KnnModel
from pergola.operators import cells
from pergola.runtime import session_settings
from pergola.sources.literal import create_literal_df
from tests.support import collect_sorted_rows


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def sum_records_written(node):
        children = node.children()
        is_match = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_match else 0
        )
        return written + sum(
            sum_records_written(children.apply(i)) for i in range(children.size())
        )

    # Force a new plan: an already executed DataFrame would reuse its shuffle output and count nothing.
    df = df.select("*")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(df.sparkSession, settings):
        df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())


def test_queries_in_one_cell_are_split_into_bounded_tasks(spark, monkeypatch):
    search_cell = neighbours._search_cell

    def bounded_search(queries, cell, **kwargs):
        if len(queries) > 55_000:
            raise MemoryError(f"{len(queries)} queries in one task")
        return search_cell(queries, cell, **kwargs)

    monkeypatch.setattr(neighbours, "_search_cell", bounded_search)
    # Simulate a table with more queries per core than the per-task row limit.
    monkeypatch.setattr(cells, "MIN_TASK_ROWS", 10**9)
    train_df = spark.range(2).selectExpr("id", "id AS label", "id * 119999D AS x")
    model = KnnModel.fit(train_df, ["x"], "label", "id", k=1)
    scored_df = model.predict(spark.range(120_000).selectExpr("double(id) AS x"))
    assert dict(scored_df.groupBy("prediction").count().collect()) == {
        0: 60_000,
        1: 60_000,
    }


def test_other_cells_return_only_better_neighbours(spark):
    # Queries lie midway between points, so a boundary query also probes the lower cell, whose point loses the id tie-break.
    train_df = spark.range(200).selectExpr(
        "-id AS id", "id AS label", "double(id) AS x"
    )
    model = KnnModel.fit(train_df, ["x"], "label", "id", k=1, cell_points=20)
    result_df = model.search(spark.range(199).selectExpr("id + 0.5D AS x"))
    assert count_shuffled_rows(result_df, "neighbours") > 0
    assert count_shuffled_rows(result_df, "buf") == 0
    assert collect_sorted_rows(result_df, "x", "neighbours.id") == [
        (i + 0.5, [-i - 1]) for i in range(199)
    ]


def test_ties_and_duplicate_ids_are_merged_across_cells(spark):
    rng = np.random.default_rng(7)
    points = [
        (i % 40, i % 3, *point)
        for i, point in enumerate(rng.integers(0, 12, (150, 2)).tolist())
    ] * 2
    incomplete_points = [(0, None, 1, 1), (1, 1, None, 1)]
    train_df = create_literal_df(
        spark, points + incomplete_points, "id bigint, label int, x bigint, y bigint"
    )
    model = KnnModel.fit(train_df, ["x", "y"], "label", "id", k=5, cell_points=30)
    actual = collect_sorted_rows(
        model.search(train_df.select("x", "y")),
        "x",
        "y",
        "neighbours.id",
        "neighbours.label",
    )
    assert len(actual) == len(points) + 1
    for x, y, ids, labels in actual:
        ranking = sorted(
            ((x - px) ** 2 + (y - py) ** 2, point_id, label)
            for point_id, label, px, py in points
        )
        assert list(zip(ids, labels)) == [neighbour[1:] for neighbour in ranking[:5]]


def test_cross_cell_search_does_not_shuffle_training_points(spark):
    train_df = spark.range(200).selectExpr("id", "id AS label", "double(id) AS x")
    model = KnnModel.fit(train_df, ["x"], "label", "id", k=1, cell_points=20)
    for batch in (range(199), range(190, 10_000), range(0)):
        scored_df = model.predict(
            spark.range(batch.start, batch.stop).selectExpr("id + 0.5D AS x")
        )
        assert count_shuffled_rows(scored_df, "point") == 0
        assert collect_sorted_rows(scored_df) == [(i + 0.5, min(i, 199)) for i in batch]


def test_partitioned_model_replicates_only_skewed_cells(spark):
    # Cell 3 has nearly all rows, and cell 4 has none.
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 100 WHEN 0 THEN 1 WHEN 1 THEN 6 ELSE 3 END AS cell"
    )
    model_df = create_literal_df(
        spark, [(cell, -cell) for cell in (1, 3, 4, 6)], "cell int, answer int"
    )

    def summarise_call(rows, cell):
        return (
            cell.select(["answer"])
            .add_column(0, "cell", rows["cell"].unique())
            .append_column("n", [[len(rows)]])
        )

    schema = create_literal_df(spark, [], "cell int, answer int, n bigint").schema
    calls_df = cells.apply_by_cell(
        df,
        cells.PartitionedModel.of(model_df, [1, 3, 4, 6]),
        summarise_call,
        schema,
        max_task_rows=1000,
    )
    assert count_shuffled_rows(calls_df, "answer") == 5
    assert max(n for *_, n in collect_sorted_rows(calls_df)) < 1200
    assert collect_sorted_rows(calls_df.groupBy("cell", "answer").sum("n")) == [
        (1, -1, 60),
        (3, -3, 5880),
        (6, -6, 60),
    ]
