"""Training data for tree ensembles: counts of labelled rows per feature vector.

Rows with identical features and label are aggregated before the shuffle. The aggregation is lossless:
every feature value is preserved, however rare, and there is no limit on the number of features or classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pergola.functions.numeric import quoted
from pergola.functions.randomness import uniform
from pergola.operators.cleaning import is_complete
from pergola.runtime import checkpoint

# Approximate limit on the number of labelled rows used to fit a model. This also bounds the model's size.
MAX_TRAINING_ROWS = 200_000


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles named ``vector``."""
    return F.expr(
        f"array({', '.join(f'double({quoted(name)}) + 0D' for name in features)})"
    ).alias("vector")


def count_training_examples(
    df: DataFrame, features: Sequence[str], label_col: str, *group_cols: str
) -> DataFrame:
    """Count the labelled rows with finite features, grouped by features, label and ``group_cols``."""
    complete_df = df.filter(is_complete(df, [*features, label_col]))
    return checkpoint(
        complete_df.groupBy(*features, label_col, *group_cols).agg(
            F.count("*").alias("n")
        )
    )


@dataclass(frozen=True)
class LabelIndex:
    """The training labels in ascending order, and their SQL type. Models identify a class by its index here."""

    labels: Sequence[Any]
    sql_type: str

    def number_of(self, label_col: str) -> Column:
        """Encode a label column as class indices, with -1 for labels not seen in training."""
        return (
            (F.array_position(self._listed(), F.col(label_col)) - 1)
            .cast("int")
            .alias("class_no")
        )

    def label_of(self, index_col: str) -> Column:
        return F.get(self._listed(), index_col)

    def _listed(self) -> Column:
        return F.lit(list(self.labels)).cast(f"array<{self.sql_type}>")


@dataclass(frozen=True)
class TrainingSet:
    """Aggregated training data.

    ``counts`` holds the row count ``n`` per ``vector`` and ``class_no``, and ``values`` lists each
    feature's distinct values.
    """

    counts: DataFrame
    features: Sequence[str]
    classes: LabelIndex
    values: Sequence[np.ndarray]
    n_rows: int

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> TrainingSet:
        return cls.from_tally(
            count_training_examples(df, features, label_col),
            features,
            label_col,
            max_rows,
        )

    @classmethod
    def from_tally(
        cls,
        counts_df: DataFrame,
        features: Sequence[str],
        label_col: str,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> TrainingSet:
        """Build a training set from the output of :func:`count_training_examples`.

        If the total exceeds ``max_rows``, all counts are scaled down proportionally, with hash-based
        stochastic rounding.
        """
        class_counts = (
            counts_df.groupBy(label_col).agg(F.sum("n")).orderBy(label_col).collect()
        )
        classes = LabelIndex(
            [row[0] for row in class_counts],
            counts_df.schema[label_col].dataType.simpleString(),
        )
        n_rows = sum(row[1] for row in class_counts)

        merged_df = counts_df.groupBy(
            feature_vector(features), classes.number_of(label_col)
        ).agg(F.sum("n").alias("n"))
        fraction = max_rows / max(n_rows, max_rows)
        scaled_df = merged_df.withColumn(
            "entry", F.xxhash64("vector", "class_no")
        ).select(
            "vector",
            "class_no",
            F.floor(F.col("n") * fraction + uniform(0, "entry", 0)).alias("n"),
        )
        sample_df = checkpoint(scaled_df.filter("n > 0"))
        distinct = (
            sample_df.select(F.posexplode("vector").alias("feature", "value"))
            .distinct()
            .toArrow()
        )
        values = [
            np.sort(distinct["value"].to_numpy()[distinct["feature"].to_numpy() == i])
            for i in range(len(features))
        ]
        return cls(sample_df, list(features), classes, values, min(n_rows, max_rows))

    def one_by_one(self) -> DataFrame:
        """Explode the counts into one row per example, with ``vector``, ``class_no`` and a 1-based ``copy`` index."""
        return self.counts.select(
            "vector", "class_no", F.explode(F.sequence(F.lit(1), "n")).alias("copy")
        )
