"""Tests for job outputs and idempotency, including reruns after an interruption."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pergola.jobs import (
    flower_features,
    flower_model,
    wine_backfill,
    wine_ingest,
)
from pergola.jobs.definitions import (
    FLOWER_MODEL_NAME,
    FLOWER_RULES,
    FLOWERS_VIEW,
    WINE_LABELLER,
    WINE_PREDICTOR,
)
from pergola.operators.expectations import ValidationError
from pergola.plans.storage import snapshot_storage_reclaim
from pergola.sources.tables import read_table
from pergola.store import KeyedTable
from pergola.streaming.features import add_wine_arrivals
from tests.support import NAN, Stop, collect_sorted_rows, stop

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
STARTER_MODELS = [
    replace(model, learner=model.starter) for model in (WINE_PREDICTOR, WINE_LABELLER)
]


@pytest.fixture(scope="module")
def given(spark, small_tables):
    return lambda name: read_table(spark, small_tables, name)


def collect_store_rows(store):
    """Return sorted rows by table name, replacing NaN with null because NaN does not equal itself."""
    return {
        table.spec.name: collect_sorted_rows(table.read().replace(NAN, None))
        for table in store.tables()
    }


class TestFlowers:
    def test_validation_rules_apply_to_upserts_but_not_backfill(self, store, given):
        table = flower_features.backfill(store, given("flower_history"))
        rows_before = collect_sorted_rows(table.read())
        assert (table.rules, table.policy) == (list(FLOWER_RULES), "strict")
        with pytest.raises(ValidationError, match="petal_width"):
            table.upsert(table.read().withColumn("petal_width", F.lit(2.51)))
        assert (
            collect_sorted_rows(
                flower_features.backfill(store, given("flower_history")).read()
            )
            == rows_before
        )

    def test_daily_job_recovers_from_interruption_and_is_idempotent(
        self, store, given, monkeypatch
    ):
        table = flower_features.backfill(store, given("flower_history"))
        rows_before = collect_sorted_rows(table.read())
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(KeyedTable, "upsert", stop)
            flower_features.upsert_valid_batches(store, given("flower_arrivals"))
        assert collect_sorted_rows(table.read()) == rows_before

        flower_features.upsert_valid_batches(store, given("flower_arrivals"))
        rows_after = collect_sorted_rows(table.read())
        flower_features.upsert_valid_batches(store, given("flower_arrivals"))
        assert collect_sorted_rows(table.read()) == rows_after != rows_before

    def test_each_training_run_registers_new_model_version(self, store, given):
        flower_features.backfill(store, given("flower_history"))
        for _ in range(2):
            flower_model.train(store)
        assert (
            store.models.versions(FLOWER_MODEL_NAME) == [1, 2]
            and store.models.load(FLOWER_MODEL_NAME).accuracy > 0.8
        )
        assert store.snapshots.entries().count() == 2

    def test_view_features_and_labels_join_one_to_one_across_sources(
        self, store, given
    ):
        table = flower_features.backfill(store, given("flower_history"))
        flower_features.upsert_valid_batches(store, given("flower_arrivals"))
        for seed in (1, 2):
            flower_features.upsert_synthetic(store, 200, seed)
        view = store.get_or_create_view(FLOWERS_VIEW)
        join_keys = list(FLOWERS_VIEW.key)
        split = view.train_test_split()
        assert view.read().select(*join_keys).distinct().count() == table.read().count()
        assert (
            split.train_features.join(split.train_labels, join_keys).count()
            == split.train_features.count()
        )


def test_approx_backfill_is_idempotent(store, given):
    wine_backfill.run(store, given("wine_assays"), exact=False)
    rows_before = collect_store_rows(store)
    fences = store.value(wine_backfill.FENCES)
    wine_backfill.run(store, given("wine_assays").repartition(7), exact=False)
    assert (
        collect_store_rows(store) == rows_before
        and store.value(wine_backfill.FENCES) == fences
    )


def test_approx_backfill_refits_cut_points_when_history_changes(
    store, given, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(KeyedTable, "upsert", stop)
        wine_backfill.run(store, given("wine_assays"), exact=False)
    wine_backfill.run(
        store,
        given("wine_assays").withColumn("alcohol", F.col("alcohol") + 100),
        exact=False,
    )
    assert min(store.value(wine_backfill.CUT_POINTS)["alcohol"]) > 100
    assert collect_sorted_rows(
        store.table("wine_features").read().select("alcohol").distinct()
    ) == [(1,), (2,), (3,), (4,)]


def test_cleanup_reclaims_storage_for_listed_views_only(spark, small_tables):
    views = {
        (row.view_name, row.view_version): row
        for row in snapshot_storage_reclaim(spark, small_tables).collect()
    }
    assert all(
        row.rows_before == 2 * row.view_rows > 0 and row.bytes_before > 0
        for row in views.values()
    )
    retained_view = views.pop(("flowers", 2))
    assert (retained_view.rows_left, retained_view.bytes_left) == (
        retained_view.rows_before,
        retained_view.bytes_before,
    )
    assert [(row.rows_left, row.bytes_left) for row in views.values()] == [(0, 0)] * 3


def test_wine_ingest_is_idempotent(spark, store, odd_tables):
    lines_df = read_table(spark, odd_tables, "wine_csv_lines")
    wine_ingest.run(store, lines_df)
    rows_before = collect_store_rows(store)
    wine_ingest.run(store, lines_df)
    assert collect_store_rows(store) == rows_before
    malformed_df = store.table("malformed_wine_lines").read().select(*lines_df.columns)
    assert not malformed_df.isEmpty() and malformed_df.exceptAll(lines_df).isEmpty()
