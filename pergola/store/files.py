"""Read and write Parquet directories and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pergola.sources.literal import create_literal_df

Record = dict[str, Any]


class NotFoundError(LookupError):
    """The requested name and version do not exist in the store."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed; retry the job."""


class StorageRoot:
    """A store's root directory. All paths are relative to it, so the store can be copied or moved."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written_here: set[str] = set()

    def reopened(self) -> StorageRoot:
        """Reopen this root for a later job in the same run, allowing it to delete data this run has written."""
        storage_root = StorageRoot(self.spark, self.root)
        storage_root._written_here = self._written_here
        return storage_root

    def location(self, path: str) -> str:
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        statuses = self._files.listStatus(self._path(path)) if self.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def others(self, parent: str, known: Sequence[str]) -> list[str]:
        """List the paths directly under ``parent``, excluding those in ``known``."""
        return [
            path
            for child in self.children(parent)
            if (path := f"{parent}/{child}") not in known
        ]

    def size(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def write_rows(
        self, parent: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write ``df`` as Parquet to a new directory under ``parent`` and return its path."""
        path = f"{parent}/{uuid.uuid4().hex}"
        df.write.parquet(self.location(path), partitionBy=list(partition_by) or None)
        self._written_here.add(path)
        return path

    def read_rows(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.location, paths))

    def written_here(self, parent: str) -> list[str]:
        """List the directories under ``parent`` that this run has written and not yet deleted."""
        return sorted(
            path for path in self._written_here if path.startswith(f"{parent}/")
        )

    def remove_own(self, parent: str, keep: Sequence[str]) -> None:
        """Delete the directories listed by :meth:`written_here`, except those in ``keep``.

        Only directories written by this run are deleted, never arbitrary paths from arguments or stored data.
        """
        for path in set(self.written_here(parent)) - set(keep):
            self._files.delete(self._path(path), True)
            self._written_here.remove(path)

    def create_record(self, path: str, record: Record) -> None:
        """Atomically write a JSON record to ``path``, which must not already exist."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            self._files.delete(temp_path, False)
            raise ConcurrentWriteError(
                f"{self.location(path)} was written by another job."
            )

    def read_record(self, path: str) -> Record:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _path(self, path: str) -> Any:
        return self._hadoop_path(self.location(path))


class Journal:
    """An append-only log of numbered JSON records in one directory. The latest record is the current state."""

    def __init__(self, storage_root: StorageRoot, path: str, subject: str):
        self._folder = storage_root
        self._path = path
        self._subject = subject

    def exists(self) -> bool:
        return self._has(1)

    def head(self) -> tuple[int, Record]:
        """Return the latest sequence number and its record."""
        seq_no = self._last_number()
        if not seq_no:
            raise NotFoundError(f"There is no {self._subject} in {self._folder.root}.")
        return seq_no, self._folder.read_record(self._record_path(seq_no))

    def latest(self) -> Record:
        return self.head()[1]

    def append(self, record: Record, after: int | None = None) -> None:
        """Append a record. If ``after`` is given, fail if it is no longer the latest sequence number."""
        seq_no = (self._last_number() if after is None else after) + 1
        self._folder.create_record(self._record_path(seq_no), record)

    def _last_number(self) -> int:
        """Find the latest sequence number by binary search; listing would not scale to years of micro-batches."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda seq_no: not self._has(seq_no),
        )

    def _has(self, seq_no: int) -> bool:
        return self._folder.exists(self._record_path(seq_no))

    def _record_path(self, seq_no: int) -> str:
        return f"{self._path}/{seq_no:08d}.json"


def versioned_path(section: str, name: str, version: int) -> str:
    """Return the relative storage path for an artifact's name and version."""
    if not name.isidentifier() or version < 1:
        raise ValueError(
            f"Need a plain name and a version from 1, not {name!r}, version {version}."
        )
    return f"{section}/{name}/v{version}"


def list_stored_versions(
    storage_root: StorageRoot, section: str, name: str
) -> list[int]:
    """List the stored versions of ``name`` in ascending order."""
    return sorted(
        int(child.removeprefix("v"))
        for child in storage_root.children(f"{section}/{name}")
    )
