"""Entry point for the data and artifacts shared between jobs."""

from __future__ import annotations

from dataclasses import asdict
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pergola.operators.columns import numeric_columns, require_columns
from pergola.operators.statistics import compute_column_statistics
from pergola.runtime import new_scratch_path
from pergola.sources.literal import create_literal_df
from pergola.store.files import (
    StorageRoot,
    Journal,
    list_stored_versions,
    versioned_path,
)
from pergola.store.registry import ModelRegistry
from pergola.store.snapshots import SnapshotCatalog
from pergola.store.tables import KeyedTable, TableSpec
from pergola.store.views import FeatureView, ViewSpec

_TABLE_LIST_SCHEMA = "table_name string, table_version int, primary_key array<string>, description string, n_rows bigint"


class FeatureStore:
    """Stores tables, views, snapshots, models, fitted values and reports under one root directory."""

    def __init__(self, spark: SparkSession, root: str | StorageRoot):
        self.spark = spark
        self._folder = (
            root if isinstance(root, StorageRoot) else StorageRoot(spark, root)
        )
        self.models = ModelRegistry(self._folder)

    @classmethod
    def scratch(cls, spark: SparkSession) -> FeatureStore:
        """Create an empty store in the application's shared directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def reopened(self) -> FeatureStore:
        """Reopen the store from storage, as the next job in the same run would."""
        return FeatureStore(self.spark, self._folder.reopened())

    @property
    def root(self) -> str:
        return self._folder.root

    @cached_property
    def snapshots(self) -> SnapshotCatalog:
        return SnapshotCatalog(self._folder)

    def get_or_create_table(self, spec: TableSpec) -> KeyedTable:
        """Open a table, creating an empty one if it does not exist."""
        return KeyedTable.get_or_create(self._folder, spec)

    def table(self, name: str, version: int = 1) -> KeyedTable:
        """Open a table by name and version, raising ``NotFoundError`` if it does not exist."""
        return KeyedTable(self._folder, name, version)

    def tables(self) -> list[KeyedTable]:
        """Return all tables, sorted by name and version."""
        return [
            self.table(name, version)
            for name in self._folder.children("tables")
            for version in list_stored_versions(self._folder, "tables", name)
            if KeyedTable.journal(self._folder, name, version).exists()
        ]

    def list_tables(self) -> DataFrame:
        """Return the name, version, primary key, description and row count of every table."""
        summaries = [
            table.read().agg(
                *map(
                    F.lit,
                    (table.spec.name, table.spec.version, list(table.spec.primary_key)),
                ),
                F.lit(table.spec.description),
                F.count("*"),
            )
            for table in self.tables()
        ]
        return reduce(
            DataFrame.union,
            summaries,
            create_literal_df(self.spark, [], _TABLE_LIST_SCHEMA),
        )

    def get_or_create_view(self, spec: ViewSpec) -> FeatureView:
        """Open a view, saving its definition if it does not exist. An existing view is left unchanged."""
        require_columns(
            self.table(spec.table_name, spec.table_version).spec.schema.names,
            spec.columns,
        )
        if len(set(spec.columns)) < len(spec.columns):
            raise ValueError(f"Key, features and labels of view {spec.name!r} overlap.")
        journal = self._journal("views", spec.name, spec.version)
        if not journal.exists():
            journal.append(asdict(spec), after=0)
        return self.view(spec.name, spec.version)

    def view(self, name: str, version: int = 1) -> FeatureView:
        """Open a view by name and version, raising ``NotFoundError`` if it does not exist."""
        spec = ViewSpec(**self._journal("views", name, version).latest())
        return FeatureView(spec, self.table(spec.table_name, spec.table_version))

    def save_value(self, name: str, value: Any, version: int = 1) -> None:
        """Save a small JSON-serializable value, such as bin edges. Doubles round-trip exactly."""
        self._journal("values", name, version).append({"value": value})

    def has_value(self, name: str, version: int = 1) -> bool:
        return self._journal("values", name, version).exists()

    def value(self, name: str, version: int = 1) -> Any:
        """Return the latest value written by :meth:`save_value` for this name and version."""
        return self._journal("values", name, version).latest()["value"]

    def publish(self, name: str, df: DataFrame, version: int = 1) -> None:
        """Publish ``df`` as the current contents of a report."""
        path = self._folder.write_rows(
            f"{versioned_path('reports', name, version)}/data", df
        )
        self._journal("reports", name, version).append(
            {"path": path, "schema": df.schema.jsonValue()}
        )

    def report(self, name: str, version: int = 1) -> DataFrame:
        """Read the latest report written by :meth:`publish` for this name and version."""
        entry = self._journal("reports", name, version).latest()
        return self._folder.read_rows(
            [entry["path"]], StructType.fromJson(entry["schema"])
        )

    def save_statistics(self, name: str, df: DataFrame, version: int = 1) -> None:
        """Compute statistics for the numeric columns of ``df`` and save them under a table's name and version."""
        self.publish(
            f"{name}_statistics",
            compute_column_statistics(df, numeric_columns(df)).coalesce(1),
            version,
        )

    def statistics(self, name: str, version: int = 1) -> DataFrame:
        """Read the latest table statistics written by :meth:`save_statistics`."""
        return self.report(f"{name}_statistics", version)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables that record its batches."""
        return self._folder.location(versioned_path("streams", name, 1))

    def unused_folders(self) -> DataFrame:
        """List the ``location`` of superseded table data, superseded reports and deleted snapshots.

        The library never deletes data written by a previous run. This list is intended for storage
        lifecycle policies and should be generated while no job is writing.
        """
        stale_paths = [
            (path,) for table in self.tables() for path in table.unused_folders()
        ]
        for name in self._folder.children("reports"):
            for version in list_stored_versions(self._folder, "reports", name):
                journal = self._journal("reports", name, version)
                data_dir = f"{versioned_path('reports', name, version)}/data"
                current_paths = [journal.latest()["path"]] if journal.exists() else []
                stale_paths += [
                    (path,) for path in self._folder.others(data_dir, current_paths)
                ]
        paths = create_literal_df(self.spark, stale_paths, "path string").union(
            self.snapshots.released_folders()
        )
        return paths.select(F.concat(F.lit(f"{self.root}/"), "path").alias("location"))

    def _journal(self, section: str, name: str, version: int) -> Journal:
        subject = f"{section.removesuffix('s')} {name!r}, version {version},"
        return Journal(
            self._folder, f"{versioned_path(section, name, version)}/journal", subject
        )
