"""Training snapshots: materialized train/test splits of feature views, and their catalog."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pergola.operators.splitting import SPLIT_SEED, TEST_FRACTION
from pergola.runtime import concurrently
from pergola.sources.literal import create_literal_df
from pergola.sources.tables import BIGINT, STRING, TIMESTAMP, build_schema
from pergola.store.files import StorageRoot, NotFoundError
from pergola.store.tables import KeyedTable, TableSpec
from pergola.store.views import FeatureView

CATALOG_SPEC = TableSpec(
    name="snapshots",
    version=1,
    schema=build_schema(
        {
            "snapshot_id": BIGINT,
            "view_name": STRING,
            "view_version": BIGINT,
            "created_at": TIMESTAMP,
            "n_rows": BIGINT,
            "n_bytes": BIGINT,
            "path": STRING,
        }
    ),
    primary_key=("snapshot_id",),
    description="Train/test snapshots of views",
)

# Tombstones for deleted snapshots prevent their IDs from being reused.
DELETED_SNAPSHOTS_SPEC = TableSpec(
    name="deleted_snapshots",
    version=1,
    schema=build_schema({"snapshot_id": BIGINT, "path": STRING}),
    primary_key=("snapshot_id",),
    description="Deleted snapshots and the folders they had",
)

_DATA_DIR = "snapshots"


@dataclass(frozen=True)
class Snapshot:
    """A snapshot ID and its stored ``rows``, which have the view's columns plus ``split``."""

    snapshot_id: int
    rows: DataFrame


class SnapshotCatalog:
    """Writes, opens and deletes snapshots. The catalog is the source of truth for which ones exist."""

    def __init__(self, storage: StorageRoot):
        self._folder = storage
        self._catalog = KeyedTable.get_or_create(storage, CATALOG_SPEC)
        self._deleted = KeyedTable.get_or_create(storage, DELETED_SNAPSHOTS_SPEC)

    def entries(self) -> DataFrame:
        """Return the catalog, with one row per snapshot."""
        return self._catalog.read()

    def adopt(self, entries_df: DataFrame) -> None:
        """Register externally created snapshots, skipping those already in the catalog."""
        self._catalog.insert_new(entries_df)

    def write(
        self,
        view: FeatureView,
        test_fraction: float = TEST_FRACTION,
        seed: int = SPLIT_SEED,
    ) -> Snapshot:
        """Materialize a view's train/test split under a new snapshot ID."""
        return self.write_all([(view, test_fraction)], seed)[0]

    def write_all(
        self, views: Sequence[tuple[FeatureView, float]], seed: int = SPLIT_SEED
    ) -> list[Snapshot]:
        """Write a snapshot per (view, test fraction) pair and register them once all writes finish."""
        spark, now = self._folder.spark, datetime.now(UTC)

        def materialize_split(
            view: FeatureView, test_fraction: float
        ) -> tuple[DataFrame, tuple]:
            split_df = view.split(test_fraction, seed)
            path = self._folder.write_rows(_DATA_DIR, split_df, partition_by=["split"])
            df = self._folder.read_rows([path], split_df.schema)
            return df, (
                view.spec.name,
                view.spec.version,
                now,
                df.count(),
                self._folder.size(path),
                path,
            )

        results = concurrently(
            spark,
            *(partial(materialize_split, view, fraction) for view, fraction in views),
        )
        first_id = max(
            1,
            *(
                table.next_number("snapshot_id")
                for table in (self._catalog, self._deleted)
            ),
        )
        entries = [(first_id + i, *entry) for i, (_, entry) in enumerate(results)]
        self._catalog.append(
            create_literal_df(spark, entries, CATALOG_SPEC.schema).coalesce(1)
        )
        return [Snapshot(first_id + i, df) for i, (df, _) in enumerate(results)]

    def open(self, snapshot_id: int) -> Snapshot:
        """Load a registered snapshot, or raise ``NotFoundError`` if it has no data in this store."""
        entry = (
            self.entries()
            .filter(F.col("snapshot_id") == snapshot_id)
            .select("path")
            .first()
        )
        if entry is None or entry.path is None:
            raise NotFoundError(
                f"There are no rows of snapshot {snapshot_id} in {self._folder.root}."
            )
        return Snapshot(
            snapshot_id,
            self._folder.spark.read.parquet(self._folder.location(entry.path)),
        )

    def delete_views(self, views: Sequence[tuple[str, int]]) -> None:
        """Delete all snapshots of the given (name, version) views."""
        self.delete_where(belongs_to_views(views))

    def keep_newest(self, limit: int) -> None:
        """Delete all but the ``limit`` most recent snapshots, breaking ties in favor of the higher ID."""
        if limit < 1:
            raise ValueError(f"The limit must be at least 1, not {limit}.")
        sort_key = F.struct(F.unix_micros("created_at").alias("time"), "snapshot_id")
        retained_df = (
            self.entries()
            .orderBy(F.desc("created_at"), F.desc("snapshot_id"))
            .limit(limit)
        )
        if cutoff := retained_df.agg(F.min(sort_key)).first()[0]:
            cutoff_cols = [
                F.lit(value).cast("bigint").alias(name)
                for name, value in cutoff.asDict().items()
            ]
            self.delete_where(sort_key < F.struct(*cutoff_cols))

    def delete_where(self, condition: Column) -> None:
        """Delete the snapshots whose catalog entries match ``condition``.

        The catalog is updated atomically before any file is deleted, so an interruption never
        loses a retained snapshot. Files written by this run are then removed. Files from earlier
        runs are left in place and reported by :meth:`leftovers`.
        """
        entries_df = self.entries()
        should_delete = F.coalesce(condition, F.lit(False))
        if not entries_df.filter(should_delete).isEmpty():
            self._deleted.insert_new(
                entries_df.filter(should_delete).select(
                    *DELETED_SNAPSHOTS_SPEC.schema.names
                )
            )
            self._catalog.replace(entries_df.filter(~should_delete))
            self._catalog.remove_replaced_data()
        if run_paths := self._folder.written_here(_DATA_DIR):
            orphaned = {
                entry.path
                for entry in self.released_folders()
                .filter(F.col("path").isin(run_paths))
                .collect()
            }
            self._folder.remove_own(
                _DATA_DIR, keep=[path for path in run_paths if path not in orphaned]
            )

    def measure(self, path: str) -> tuple[int, int]:
        """Return a snapshot directory's row count and size in bytes, from storage rather than the catalog."""
        if not self._folder.exists(path):
            return 0, 0
        return self._folder.read_rows(
            [path], build_schema({"split": STRING})
        ).count(), self._folder.size(path)

    def released_folders(self) -> DataFrame:
        """Return each deleted snapshot's ``path`` in this store, unless the catalog still references it."""
        active_paths_df = self.entries().select("path").dropna()
        return (
            self._deleted.read()
            .select("path")
            .dropna()
            .distinct()
            .join(active_paths_df, "path", "left_anti")
        )

    def leftovers(self) -> Iterator[tuple[str, int]]:
        """Yield the location and size in bytes of each deleted snapshot whose files remain from an earlier run."""
        for (path,) in self.released_folders().toLocalIterator():
            if path.startswith(f"{_DATA_DIR}/") and self._folder.exists(path):
                yield self._folder.location(path), self._folder.size(path)


def belongs_to_views(views: Sequence[tuple[str, int]]) -> Column:
    """Return a predicate matching the catalog entries of the given (name, version) views."""
    condition = F.lit(False)
    for name, version in views:
        condition |= (F.col("view_name") == name) & (F.col("view_version") == version)
    return condition
