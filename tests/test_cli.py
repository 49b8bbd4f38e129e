import csv
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import pergola
from pergola.cli import main
from pergola.domain import flowers, wines
from pergola.plans import preparation_sql, storage_sql
from tests.support import assert_same_table, run_sql, write_tables


@pytest.fixture
def run(store, capsys):
    def run_command(name, *args):
        main([name, "--store", store.root, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def export_csv(data_dir, table, headers, path):
    rows = run_sql(
        data_dir, f"SELECT {', '.join(headers.values())} FROM {table} ORDER BY row_id"
    ).to_pylist()
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([headers, *(row.values() for row in rows)])
    return path


def test_wine_backfill_from_csv_matches_parquet(run, store, small_tables, tmp_path):
    # CSV cannot distinguish empty strings from nulls, so normalize them to null in both inputs.
    assays = run_sql(
        small_tables,
        "SELECT * REPLACE (nullif(wine_type, '') AS wine_type) FROM wine_assays",
    )
    parquet_dir = write_tables(tmp_path, wine_assays=assays.to_pylist())
    run(
        "wine-backfill",
        "--csv",
        "--history",
        export_csv(parquet_dir, "wine_assays", wines.CSV_HEADERS, tmp_path / "w.csv"),
    )
    expected = run_sql(parquet_dir, preparation_sql.WINE_BACKFILL)
    assert_same_table(
        store.table("wine_features").read().select(*expected.column_names).toArrow(),
        expected,
    )


def test_flower_pipeline_end_to_end(run, store, small_tables, tmp_path):
    history_path = export_csv(
        small_tables, "flower_history", flowers.CSV_HEADERS, tmp_path / "f.csv"
    )
    run("flower-backfill", "--csv", "--history", history_path)
    expected = run_sql(small_tables, storage_sql.FLOWER_BACKFILL).select(
        list(flowers.CSV_HEADERS)
    )
    assert_same_table(
        store.table("flowers").read().select(*flowers.CSV_HEADERS).toArrow(), expected
    )
    assert "weighted avg" in run("flower-train")

    for seed, n_rows, expected_output in (
        (1, 1, "No confusion matrix"),
        (2, 50, "Confusion matrix"),
    ):
        run("flower-daily", "--random", n_rows, "--seed", seed)
        run("flower-score")
        assert expected_output in run("monitor", "flower")
    assert store.table("flower_predictions").read().count() == 51

    assert "earlier runs wrote remain" in run("cleanup")
    assert store.snapshots.entries().isEmpty()
    assert "/snapshots/" in run("compact") and "flower_classifier" in run("inventory")


def test_job_exits_with_error_when_input_table_is_missing(run):
    with pytest.raises(
        SystemExit,
        match="pergola wine-train: There is no table 'wine_features', version 1",
    ):
        run("wine-train")


def test_query_writes_output_and_rejects_existing_directory(
    spark, small_tables, tmp_path
):
    args = [
        "query",
        "flower_expectations",
        "--data",
        small_tables,
        "--output",
        str(tmp_path / "result"),
    ]
    main(args)
    assert pq.read_table(tmp_path / "result").num_rows == 4
    with pytest.raises(Exception, match="already exists"):
        main(args)


def test_queries_run_without_package_installed_on_workers(small_tables, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(pergola.__file__).parents[1])!r})
from pergola.plans import exploration, streams, training
from pergola.runtime import concurrently
from pergola.session import build_session
spark = build_session(master="local[4]", settings={{"spark.sql.shuffle.partitions": "2"}})
queries = (exploration.bootstrap_mean_intervals, streams.stream_wine_scores, training.model_selection)
concurrently(spark, *(lambda query=query: query(spark, {small_tables!r}).collect() for query in queries))
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=600
    )
