import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pergola.operators.expectations import RangeRule, ValidationError
from pergola.sources.literal import create_literal_df
from pergola.sources.tables import BIGINT, DOUBLE, build_schema
from pergola.store import (
    ConcurrentWriteError,
    FeatureStore,
    NotFoundError,
    TableSpec,
    ViewSpec,
    tables,
)
from pergola.store.files import StorageRoot, Journal
from tests.support import Stop, copy_store, collect_sorted_rows, stop

SCHEMA = build_schema({"key": BIGINT, "time": BIGINT, "v": DOUBLE})
READINGS = TableSpec(
    "readings", 1, SCHEMA, primary_key=("key",), order_by=("time",), description="Test"
)
VIEW = ViewSpec.over(READINGS, labels=["v"])


@pytest.fixture
def table(store):
    return store.get_or_create_table(READINGS)


@pytest.fixture
def readings(spark):
    return lambda *rows: create_literal_df(spark, rows, READINGS.schema).coalesce(1)


@pytest.mark.parametrize(
    "max_broadcast_keys", [100, 0], ids=["few changes", "many changes"]
)
def test_upsert_keeps_latest_record_when_writes_arrive_out_of_order(
    table, readings, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    table.upsert(readings((1, 1, 1.0), (2, 5, 2.0), (3, 1, 3.0), (3, 2, 3.5)))
    updates_df = readings((1, 2, None), (2, 4, 9.0), (3, 2, 0.5), (4, 1, 4.0))
    for _ in range(2):
        table.upsert(updates_df)
        assert collect_sorted_rows(table.read()) == [
            (1, 2, None),
            (2, 5, 2.0),
            (3, 2, 0.5),
            (4, 1, 4.0),
        ]


def test_insert_new_does_not_overwrite_existing_rows(table, readings):
    table.insert_new(readings((1, 1, 1.0), (1, 1, 1.0)))
    table.insert_new(readings((1, 9, 9.0), (2, 1, 2.0)))
    assert collect_sorted_rows(table.read()) == [(1, 1, 1.0), (2, 1, 2.0)]


def test_compacting_small_writes_preserves_table_contents(table, readings, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    rng = random.Random(0)
    expected = {key: (key, 0, 0.0) for key in range(300)}
    table.append(readings(*expected.values()))
    for step in range(10):
        rows = [
            (
                rng.randrange(3) if step % 3 else 1000 + step,
                rng.randrange(3),
                float(step),
            )
        ]
        (table.upsert if step % 3 else table.append)(readings(*rows))
        expected.update(
            {row[0]: row for row in rows if row[1] >= expected.get(row[0], row)[1]}
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert collect_sorted_rows(table.read()) == sorted(expected.values())
    assert table.next_number("key") == 1010

    table.compact()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert collect_sorted_rows(table.read()) == sorted(expected.values())


def test_next_number_does_not_rescan_old_folders_after_reopening(
    store, table, readings, monkeypatch
):
    table.append(readings((-7, 1, 1.0)))
    table.append(readings((table.next_number("key"), 1, 1.0)))
    scanned_paths = []
    read_rows = StorageRoot.read_rows

    def read_rows_spy(storage_root, paths, schema):
        scanned_paths.extend(paths)
        return read_rows(storage_root, paths, schema)

    monkeypatch.setattr(StorageRoot, "read_rows", read_rows_spy)
    assert store.table("readings").next_number("key") == -5 and len(scanned_paths) == 1


def test_failed_write_leaves_table_unchanged(table, readings):
    table.upsert(readings((1, 1, 1.0)))
    with pytest.raises(Exception, match="lacks a value in its key"):
        table.upsert(readings((1, 2, 2.0), (None, 2, 2.0)))
    assert collect_sorted_rows(table.read()) == [(1, 1, 1.0)]


def test_reads_have_snapshot_isolation(table, readings):
    table.upsert(readings((1, 1, 1.0)))
    original_df = table.read()
    table.upsert(readings((1, 2, 2.0)))
    table.compact()
    assert collect_sorted_rows(original_df) == [(1, 1, 1.0)]


def test_strict_validation_rejects_entire_write(store, table, readings):
    table.save_rules([RangeRule("v", 0.0, 1.0)])
    partly_invalid_df = readings((1, 1, 0.5), (2, 1, 1.5))
    with pytest.raises(ValidationError):
        store.table("readings").upsert(partly_invalid_df)
    assert table.read().isEmpty() and not table.unused_folders()

    table.save_rules(table.rules, tables.LENIENT)
    table.upsert(partly_invalid_df)
    assert table.read().count() == 2


def test_micro_batch_is_applied_exactly_once(table, readings):
    for batch_id in (0, 0, 1, 0):
        table.append(readings((batch_id, 1, 1.0)), batch=("feed", batch_id))
    assert collect_sorted_rows(table.read(), "key") == [(0,), (1,)]
    assert table.has_applied(("feed", 1)) and not table.has_applied(("other", 0))


def test_versions_are_separate_tables(store, table, readings):
    store.get_or_create_table(replace(READINGS, version=2)).upsert(
        readings((1, 1, 1.0))
    )
    store.get_or_create_table(replace(READINGS, version=2, description="Ignored"))
    assert collect_sorted_rows(store.list_tables()) == [
        ("readings", 1, ["key"], "Test", 0),
        ("readings", 2, ["key"], "Test", 1),
    ]


def test_unknown_and_conflicting_definitions_fail_clearly(store, table):
    with pytest.raises(NotFoundError, match="no table 'readings', version 2"):
        store.table("readings", 2)
    with pytest.raises(NotFoundError, match="no view 'readings'"):
        store.view("readings")
    with pytest.raises(ValueError, match="other columns or key"):
        store.get_or_create_table(replace(READINGS, primary_key=("time",)))
    with pytest.raises(ValueError, match="plain name"):
        store.get_or_create_table(replace(READINGS, name="../elsewhere"))
    with pytest.raises(ValueError, match="'colour'"):
        store.get_or_create_view(replace(VIEW, features=("colour",)))
    with pytest.raises(ValueError, match="overlap"):
        store.get_or_create_view(replace(VIEW, features=("key",)))


def test_saved_view_is_reopened_unchanged(store, table):
    store.get_or_create_view(VIEW)
    view = store.get_or_create_view(replace(VIEW, features=()))
    assert view.read().columns == ["key", "time", "v"]
    assert store.view("readings").read_for_scoring().columns == ["key", "time"]
    assert view.train_test_split().test_labels.columns == ["key", "v"]


def test_journal_rejects_concurrent_write(spark, tmp_path):
    journal = Journal(StorageRoot(spark, str(tmp_path)), "journal", "journal")
    for version in range(1, 12):
        journal.append({"n": version}, after=version - 1)
        assert journal.head() == (version, {"n": version})
    with pytest.raises(ConcurrentWriteError):
        journal.append({"n": "late"}, after=10)
    assert journal.latest() == {"n": 11}


def test_copied_store_is_self_contained(store, table, readings, tmp_path):
    table.upsert(readings((1, 1, 1.0)))
    store.save_value("cuts", {"v": [6.3999999999999995, 5e-324]})
    copy = copy_store(store, tmp_path)
    assert collect_sorted_rows(copy.table("readings").read()) == [(1, 1, 1.0)]
    assert all("/copy/" in file for file in copy.table("readings").read().inputFiles())
    assert copy.value("cuts") == {"v": [6.3999999999999995, 5e-324]}


def test_republishing_replaces_report_and_marks_old_folder_unused(store, readings):
    for key in (1, 2):
        store.publish("summary", readings((key, 1, 1.0)))
    ((unused_path,),) = collect_sorted_rows(store.unused_folders())
    assert collect_sorted_rows(store.report("summary"), "key") == [(2,)]
    assert collect_sorted_rows(store.spark.read.parquet(unused_path), "key") == [(1,)]


class TestSnapshots:
    @pytest.fixture
    def view(self, store, table, readings):
        table.upsert(readings(*((key, 1, 1.0) for key in range(50))))
        return store.get_or_create_view(VIEW)

    @staticmethod
    def folders(store):
        return list((Path(store.root) / "snapshots").iterdir())

    def test_later_writes_leave_snapshot_unchanged(self, store, view, readings):
        snapshot = store.snapshots.write(view)
        expected = collect_sorted_rows(view.split())
        view.table.upsert(readings((0, 2, 2.0), (99, 2, 2.0)))
        assert (
            collect_sorted_rows(store.snapshots.open(snapshot.snapshot_id).rows)
            == expected
        )
        assert collect_sorted_rows(
            store.snapshots.entries(), "snapshot_id", "view_name", "n_rows"
        ) == [(1, "readings", 50)]

    def test_incomplete_snapshot_is_not_listed(self, store, view):
        with pytest.raises(ValueError, match="test_share"):
            store.snapshots.write_all([(view, 0.2), (view, 2.0)])
        assert store.snapshots.entries().isEmpty()

    def test_retention_removes_the_oldest_and_never_reuses_an_id(self, store, view):
        store.snapshots.write_all([(view, 0.2)] * 3)
        for _ in range(2):
            store.snapshots.keep_newest(2)
            assert (
                collect_sorted_rows(store.snapshots.entries(), "snapshot_id")
                == [(2,), (3,)]
                and len(self.folders(store)) == 2
            )
        with pytest.raises(NotFoundError):
            store.snapshots.open(1)

        store.snapshots.delete_views([("readings", 2), ("Readings", 1)])
        assert store.snapshots.open(2).rows.count() == 50
        store.snapshots.delete_views([("readings", 1)])
        assert not self.folders(store) and store.snapshots.write(view).snapshot_id == 4

    def test_files_from_previous_run_are_marked_unused_but_not_deleted(
        self, spark, store, view
    ):
        store.snapshots.write(view)
        next_run_store = FeatureStore(spark, store.root)
        next_run_store.snapshots.delete_views([("readings", 1)])
        (folder,) = self.folders(store)
        assert next_run_store.snapshots.entries().isEmpty()
        assert (str(folder),) in collect_sorted_rows(next_run_store.unused_folders())
        assert [location for location, _ in next_run_store.snapshots.leftovers()] == [
            str(folder)
        ]

    def test_retry_in_same_run_completes_interrupted_file_cleanup(
        self, store, view, monkeypatch
    ):
        store.snapshots.write(view)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(tables.KeyedTable, "remove_replaced_data", stop)
            store.snapshots.delete_views([("readings", 1)])
        assert self.folders(store)
        store.reopened().snapshots.delete_views([("readings", 1)])
        assert not self.folders(store) and not list(store.snapshots.leftovers())

    def test_uncommitted_deletion_releases_no_folders(self, store, view, monkeypatch):
        store.snapshots.write(view)
        monkeypatch.setattr(tables.KeyedTable, "replace", stop)
        with pytest.raises(Stop):
            store.snapshots.delete_views([("readings", 1)])
        assert (
            store.snapshots.released_folders().isEmpty()
            and store.snapshots.open(1).rows.count() == 50
        )

    def test_deleting_imported_catalog_entry_does_not_delete_its_path(
        self, spark, store, view
    ):
        store.snapshots.adopt(
            spark.range(1).select(
                F.col("id").alias("snapshot_id"), F.lit("tables").alias("path")
            )
        )
        store.snapshots.delete_where(F.lit(True))
        assert view.read().count() == 50
