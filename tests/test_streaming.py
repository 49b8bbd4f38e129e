"""Tests that streams recover with exactly-once results after failing immediately after a write."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pergola.domain import wines
from pergola.jobs import wine_backfill
from pergola.jobs.definitions import WINE_FEATURES
from pergola.plans import streams_sql
from pergola.plans.inputs_sql import all_finite
from pergola.sources.tables import read_table
from pergola.store import FeatureStore
from pergola.store.files import Journal
from pergola.streaming import features, summaries
from pergola.streaming.feeds import Feed
from tests.support import Stop, assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture
def interrupted(spark, store, odd_tables, monkeypatch):
    """Return a runner that fails a job after its second micro-batch is written, then restarts it as a new run."""

    def run(job, table_name):
        source = Feed.replaying(spark, odd_tables, table_name)
        append = Journal.append

        def append_and_stop(journal, record, after=None):
            append(journal, record, after)
            if 1 in record.get("streams", {}).values():
                raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(Journal, "append", append_and_stop)
            job(store, source)
        return job(FeatureStore(spark, store.root), source).read()

    return run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            features.apply_wine_writes,
            "wine_feature_writes",
            streams_sql.STREAM_FEATURE_UPSERT,
        ),
        (
            summaries.count_confusion,
            "wine_prediction_log",
            streams_sql.STREAM_MONITOR_CONFUSION,
        ),
        (
            summaries.track_statistics,
            "wine_arrivals",
            streams_sql.STREAM_TABLE_STATISTICS,
        ),
    ],
    ids=["writes", "confusion", "statistics"],
)
def test_restart_does_not_lose_or_duplicate_records(
    interrupted, odd_tables, job, table, sql
):
    assert_same_table(
        interrupted(job, table).drop("origin", "origin_id").toArrow(),
        run_sql(odd_tables, sql),
    )


def test_each_flower_is_stored_or_quarantined_once(interrupted, store, odd_tables):
    stored_df = interrupted(
        features.add_flower_arrivals, "flower_arrivals"
    ).withColumnRenamed("origin_id", "arrival_id")
    assert_same_table(
        stored_df.drop("origin").toArrow(),
        run_sql(odd_tables, streams_sql.STREAM_FLOWER_INGEST),
    )
    quarantined = collect_sorted_rows(
        store.table("quarantined_flowers").read(), "arrival_id", "reasons"
    )
    assert len(quarantined) == len(dict(quarantined)) > 0 and all(
        reasons for _, reasons in quarantined
    )


def test_each_wine_gets_one_key(spark, interrupted, store, odd_tables):
    wine_backfill.fit_and_save_cut_points(
        store, read_table(spark, odd_tables, "wine_assays")
    )
    stored_rows = collect_sorted_rows(
        interrupted(features.add_wine_arrivals, "wine_arrivals"),
        "wine_key",
        "origin_id",
    )
    complete_ids_sql = f"SELECT DISTINCT arrival_id FROM wine_arrivals WHERE {all_finite(wines.BINNED_COLUMNS)} ORDER BY 1"
    assert [key for key, _ in stored_rows] == list(range(len(stored_rows)))
    assert (
        sorted(arrival_id for _, arrival_id in stored_rows)
        == run_sql(odd_tables, complete_ids_sql)[0].to_pylist()
    )


def test_restart_processes_only_new_files_and_keeps_deduplication_state(
    spark, store, odd_tables, tmp_path
):
    arrivals_df = read_table(spark, odd_tables, "wine_arrivals")
    source = Feed(str(tmp_path / "feed"), arrivals_df.schema, state_partitions=2)
    settings_before = spark.conf.getAll
    for batch_df in (arrivals_df.filter("wine_type = 'red'"), arrivals_df):
        batch_df.write.mode("append").parquet(source.path)
        table = summaries.track_statistics(store, source)
    assert_same_table(
        table.read().toArrow(), run_sql(odd_tables, streams_sql.STREAM_TABLE_STATISTICS)
    )
    assert (
        len(
            list(
                Path(store.stream_checkpoint("wine_statistics")).glob("commits/[0-9]*")
            )
        )
        == 2
    )
    assert spark.conf.getAll == settings_before


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, store, odd_tables
):
    source = Feed.replaying(spark, odd_tables, "wine_feature_writes")
    store.get_or_create_table(WINE_FEATURES).upsert(
        spark.read.parquet(source.path), batch=("wine_writes", 7)
    )
    with pytest.raises(StreamingQueryException, match="ahead of the checkpoint"):
        features.apply_wine_writes(store, source)
