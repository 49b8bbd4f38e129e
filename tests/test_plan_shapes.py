"""Tests for physical plan properties that affect performance on large tables."""

import re
from types import SimpleNamespace

import pytest

from pergola.jobs.definitions import WINE_FEATURES
from pergola.operators import joins
from pergola.operators.numbering import add_row_numbers
from pergola.plans import (
    exploration,
    inputs,
    monitoring,
    neighbours,
    preparation,
    storage,
)
from pergola.runtime import checkpoint, session_settings, get_shared_dir
from pergola.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_completeness_filters_are_pushed_down(spark, small_tables, plan_of):
    plan = plan_of(preparation.drop_incomplete_duplicates(spark, small_tables))
    assert (
        re.search(r"PushedFilters: \[.*LessThan\(fixed_acid,Infinity\)", plan)
        and "winery_id" not in plan
    )


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (exploration.categorical_describe, "alcohol"),
        (monitoring.daily_accuracy, "wine_key"),
        (monitoring.live_versus_registered_accuracy, "logged_at"),
        (monitoring.predictions_with_labels, "alcohol"),
    ],
)
def test_scans_prune_unused_columns(spark, small_tables, plan_of, query, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(query(spark, small_tables)))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "query", [storage.feature_head_tail, monitoring.recent_predictions]
)
def test_top_n_queries_avoid_global_sort(spark, small_tables, plan_of, query):
    plan = plan_of(query(spark, small_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("condition", [inputs.is_first_load, inputs.is_last_day])
def test_written_at_filters_are_pushed_down(spark, small_tables, plan_of, condition):
    writes_df = read_table(spark, small_tables, "wine_feature_writes")
    assert re.search(
        r"PushedFilters: \[.*ThanOrEqual\(written_at,",
        plan_of(writes_df.filter(condition(writes_df))),
    )


def test_neighbour_search_avoids_cross_join(spark, small_tables, plan_of):
    plan = plan_of(neighbours.flower_nearest_neighbours(spark, small_tables))
    assert "FlatMapCoGroupsInArrow" in plan and not re.search(
        "NestedLoop|Cartesian", plan
    )


def test_row_numbering_avoids_window_and_extra_shuffle(spark, plan_of):
    assert not re.search(
        "Window|Exchange", plan_of(add_row_numbers(spark.range(100), ["id"], "no"))
    )


def test_reading_a_table_with_few_changes_does_not_shuffle_it(
    spark, store, small_tables, plan_of
):
    writes_df = read_table(spark, small_tables, "wine_feature_writes")
    table = store.get_or_create_table(WINE_FEATURES)
    table.upsert(writes_df)
    assert "Exchange" not in plan_of(table.read())
    table.upsert(writes_df.filter("wine_key = 1"))
    plan = plan_of(table.read())
    assert "BroadcastHashJoin LeftAnti" in plan and "SortMergeJoin" not in plan


def test_summary_is_broadcast_only_below_size_threshold(
    spark, many_partitions, plan_of, monkeypatch
):
    df = spark.range(100).selectExpr("id", "id % 7 AS key")
    summary_df = spark.range(5).selectExpr("id AS key", "-id AS v")
    broadcast_join_df = joins.join_summary(df, summary_df, ["key"], ["id"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    shuffle_join_df = joins.join_summary(df, summary_df, ["key"], ["id"])
    assert "Broadcast" in plan_of(broadcast_join_df) and "Broadcast" not in plan_of(
        shuffle_join_df
    )
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        shuffle_join_df
    )


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_overlapping_session_settings_restore_original_config(spark):
    first, second = (
        session_settings(spark, {"made.up.setting": value}) for value in "ab"
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("made.up.setting") == "b"
    assert spark.conf.get("made.up.setting", None) is None
