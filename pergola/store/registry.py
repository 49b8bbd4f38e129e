"""Model registry that stores fitted models by name and version, with their accuracy and schemas."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pergola.functions.numeric import finite
from pergola.models.ensembles import TreeEnsemble
from pergola.models.neighbours import KnnModel
from pergola.operators.latest import get_latest_per_key
from pergola.runtime import concurrently
from pergola.sources.literal import create_literal_df
from pergola.sources.tables import SCHEMAS
from pergola.store.files import (
    StorageRoot,
    Journal,
    NotFoundError,
    Record,
    list_stored_versions,
    versioned_path,
)

Model = TreeEnsemble | KnnModel

_MODEL_CLASSES_BY_KIND = {model.kind: model for model in (TreeEnsemble, KnnModel)}
_ENTRY_SCHEMA = SCHEMAS["model_entries"]


@dataclass(frozen=True)
class RegisteredModel:
    """A model loaded from the registry, with its metadata and reports."""

    model: Model
    model_id: int
    name: str
    version: int
    accuracy: float | None
    input_columns: list[str]
    extras: Mapping[str, Any]
    report: Callable[[str], DataFrame]


class ModelRegistry:
    """Versioned model storage. Re-registering a name and version appends an entry that supersedes earlier ones."""

    def __init__(self, storage_root: StorageRoot):
        self._folder = storage_root

    def has(self, name: str, version: int) -> bool:
        return self._journal(name, version).exists()

    def versions(self, name: str) -> list[int]:
        """List a model's registered versions in ascending order."""
        return [
            version
            for version in list_stored_versions(self._folder, "models", name)
            if self.has(name, version)
        ]

    def register(
        self,
        name: str,
        model: Model,
        *,
        inputs: StructType,
        outputs: StructType,
        accuracy: float | None,
        description: str,
        version: int | None = None,
        reports: Mapping[str, DataFrame] | None = None,
        extras: Mapping[str, Any] | None = None,
    ) -> int:
        """Register a model and return its version, which defaults to the next version for ``name``.

        ``reports`` are DataFrames, such as a confusion matrix. ``extras`` are JSON-serializable
        values needed for scoring, such as bin edges.
        """
        version = version or max(self.versions(name), default=0) + 1
        data_dir = f"{versioned_path('models', name, version)}/data"

        def write_artifact(df: DataFrame) -> Record:
            return {
                "path": self._folder.write_rows(data_dir, df),
                "schema": df.schema.jsonValue(),
            }

        table, settings = model.to_saved()
        reports = reports or {}
        artifacts = concurrently(
            self._folder.spark,
            *(partial(write_artifact, df) for df in (table, *reports.values())),
        )
        entry = {
            "model_id": uuid.uuid4().int >> 65,
            "model_name": name,
            "model_version": version,
            "created_at": datetime.now(UTC).isoformat(),
            "accuracy": accuracy,
            "input_schema": _serialize_schema(inputs),
            "output_schema": _serialize_schema(outputs),
            "remarks": description,
            "kind": model.kind,
            "settings": settings,
            "table": artifacts[0],
            "reports": dict(zip(reports, artifacts[1:])),
            "extras": dict(extras or {}),
        }
        self._journal(name, version).append(entry)
        return version

    def load(self, name: str, version: int | None = None) -> RegisteredModel:
        """Load a model from the latest entry for ``version``, which defaults to the highest registered version."""
        version = version or max(self.versions(name), default=1)
        entry = self._journal(name, version).latest()

        def read_artifact(artifact: Record) -> DataFrame:
            return self._folder.read_rows(
                [artifact["path"]], StructType.fromJson(artifact["schema"])
            )

        def load_report(report_name: str) -> DataFrame:
            if report_name not in entry["reports"]:
                raise NotFoundError(
                    f"Model {name!r}, version {version}, has no report {report_name!r}."
                )
            return read_artifact(entry["reports"][report_name])

        return RegisteredModel(
            model=_MODEL_CLASSES_BY_KIND[entry["kind"]].from_saved(
                read_artifact(entry["table"]), entry["settings"]
            ),
            model_id=entry["model_id"],
            name=name,
            version=version,
            accuracy=entry["accuracy"],
            input_columns=[column["column_name"] for column in entry["input_schema"]],
            extras=entry["extras"],
            report=load_report,
        )

    def entries(self) -> DataFrame:
        """Return the latest entry for each model name and version, using the ``model_entries`` schema."""
        rows = []
        for name in self._folder.children("models"):
            for version in self.versions(name):
                entry = self._journal(name, version).latest()
                entry["created_at"] = datetime.fromisoformat(entry["created_at"])
                rows.append([entry[column] for column in _ENTRY_SCHEMA.names])
        return create_literal_df(self._folder.spark, rows, _ENTRY_SCHEMA)

    def _journal(self, name: str, version: int) -> Journal:
        path = f"{versioned_path('models', name, version)}/journal"
        return Journal(self._folder, path, f"model {name!r}, version {version},")


def resolve_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per model name and version, flagging each model's most accurate version.

    Ties in accuracy go to the higher version. An entry without a finite accuracy is never flagged as best.
    """
    latest_entries = get_latest_per_key(
        entries, ["model_name", "model_version"], ["created_at", "model_id"]
    )
    accuracy_window = Window.partitionBy("model_name").orderBy(
        F.desc_nulls_last("accuracy"), F.desc("model_version")
    )
    return latest_entries.select(
        "model_name",
        "model_version",
        "model_id",
        finite("accuracy"),
        F.col("input_schema.column_name").alias("input_columns"),
    ).withColumn(
        "is_best",
        (F.row_number().over(accuracy_window) == 1) & F.col("accuracy").isNotNull(),
    )


def _serialize_schema(schema: StructType) -> list[Record]:
    return [
        {"column_name": field.name, "column_type": field.dataType.simpleString()}
        for field in schema
    ]
