"""Deterministic train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pergola.functions.randomness import portable_uniform
from pergola.operators.numbering import number_within_groups

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
SPLIT_SEED = 7


class TrainTestSplit(NamedTuple):
    """Features and labels for the train and test sets. Each DataFrame includes the key columns for joining."""

    train_features: DataFrame
    test_features: DataFrame
    train_labels: DataFrame
    test_labels: DataFrame


def assign_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a ``split`` column based only on the key and seed, so new rows never change existing assignments."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}.")
    return df.withColumn(
        "split",
        F.when(portable_uniform(seed, key_cols) < test_share, TEST).otherwise(TRAIN),
    )


def is_test() -> Column:
    """Return a predicate matching the rows that :func:`assign_split` assigned to the test set."""
    return F.col("split") == TEST


def split_features_and_labels(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    label_cols: Sequence[str],
) -> TrainTestSplit:
    """Split ``df`` into train and test features and labels using its ``split`` column."""
    splits = (df.filter(~is_test()), df.filter(is_test()))
    projections = [
        list(dict.fromkeys([*key_cols, *columns]))
        for columns in (feature_cols, label_cols)
    ]
    return TrainTestSplit(
        *(split_df.select(*columns) for columns in projections for split_df in splits)
    )


def assign_folds(
    df: DataFrame, label_col: str, order_by: Sequence[str], n_folds: int = 3
) -> DataFrame:
    """Add a 1-based ``fold`` column for stratified k-fold cross-validation.

    Each class is sorted by ``order_by`` and divided into contiguous folds whose sizes differ by at most one row.
    """
    return number_within_groups(df, [label_col], order_by).select(
        *df.columns, F.expr(f"int({n_folds} * position div group_size) + 1 AS fold")
    )
