"""Evaluate a model on its holdout set before it is registered."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.functions.numeric import safe_divide
from pergola.operators.evaluation import (
    classification_report,
    confusion_counts,
    confusion_matrix,
    is_correct,
)
from pergola.runtime import checkpoint

CONFUSION_MATRIX = "confusion_matrix"
CLASSIFICATION_REPORT = "classification_report"


class Evaluation(NamedTuple):
    """Test accuracy (None if the test set is empty) and the reports to save with the model."""

    accuracy: float | None
    reports: dict[str, DataFrame]


def evaluate(predictions: DataFrame, label_col: str) -> Evaluation:
    """Compute accuracy and evaluation reports in a single pass over test rows with a ``prediction``."""
    counts = checkpoint(
        confusion_counts(
            predictions.select(F.col(label_col).alias("true_label"), "prediction")
        )
    )
    accuracy_expr = safe_divide(
        F.sum(is_correct().cast("int") * F.col("n")), F.sum("n")
    )
    return Evaluation(
        accuracy=counts.agg(accuracy_expr).first()[0],
        reports={
            CONFUSION_MATRIX: confusion_matrix(counts).drop("n_predicted_classes"),
            CLASSIFICATION_REPORT: classification_report(counts),
        },
    )
