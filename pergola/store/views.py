"""Feature views: named selections of a table's feature and label columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from pergola.operators.cleaning import is_complete
from pergola.operators.columns import require_columns
from pergola.operators.splitting import (
    SPLIT_SEED,
    TEST_FRACTION,
    TrainTestSplit,
    assign_split,
    split_features_and_labels,
)
from pergola.store.tables import KeyedTable, TableSpec


@dataclass(frozen=True)
class ViewSpec:
    """Definition of a feature view. ``key`` identifies each row and is never used as a feature.

    Rows are assigned to splits by the full key, unless ``split_by`` specifies a subset of its columns.
    """

    name: str
    version: int
    table_name: str
    table_version: int
    key: Sequence[str]
    features: Sequence[str]
    labels: Sequence[str] = ()
    description: str = ""
    split_by: Sequence[str] = ()

    @classmethod
    def over(
        cls,
        table_spec: TableSpec,
        labels: Sequence[str] = (),
        without: Sequence[str] = (),
        description: str = "",
    ) -> ViewSpec:
        """Define a view named after its table. All columns except the key, labels and ``without`` are features."""
        non_feature_cols = (*table_spec.primary_key, *labels, *without)
        require_columns(table_spec.schema.names, non_feature_cols)
        features = tuple(
            name for name in table_spec.schema.names if name not in non_feature_cols
        )
        name = table_spec.name
        version = table_spec.version
        return cls(
            name,
            version,
            name,
            version,
            table_spec.primary_key,
            features,
            tuple(labels),
            description,
        )

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.features, *self.labels]


@dataclass(frozen=True)
class FeatureView:
    """A saved view bound to its table. Each read reflects the table's current state."""

    spec: ViewSpec
    table: KeyedTable

    def read(self, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Read the key, feature and label columns, plus any ``extra_cols`` from the table."""
        return self.table.read().select(*self.spec.columns, *extra_cols)

    def read_for_scoring(self) -> DataFrame:
        """Read the key and feature columns."""
        return self.without_labels(self.read())

    def without_labels(self, df: DataFrame) -> DataFrame:
        """Select the key and feature columns of a DataFrame read from this view."""
        return df.select(*self.spec.key, *self.spec.features)

    def is_trainable(self, df: DataFrame) -> Column:
        """Return a predicate matching rows with no missing features or labels."""
        return is_complete(df, [*self.spec.features, *self.spec.labels])

    def split(
        self, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
    ) -> DataFrame:
        """Return all rows with their train/test assignment in a ``split`` column."""
        return assign_split(
            self.read(), self.spec.split_by or self.spec.key, test_fraction, seed
        )

    def train_test_split(
        self, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
    ) -> TrainTestSplit:
        """Return the train and test features and labels from :meth:`split` as four DataFrames aligned by key."""
        return split_features_and_labels(
            self.split(test_fraction, seed),
            self.spec.key,
            self.spec.features,
            self.spec.labels,
        )
