"""Classification metrics for DataFrames with ``true_label`` and ``prediction`` columns.

Every metric starts from a single count aggregation, so only one row per group and class pair
is shuffled. Rows with a missing label or prediction are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pergola.functions.numeric import safe_divide
from pergola.operators.joins import join_null_safe

OUTCOME_COLUMNS = ("true_label", "prediction")
_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def is_correct() -> Column:
    """Return whether the prediction equals the label, or null if either is null."""
    return F.expr("prediction = true_label")


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy`` per group."""
    return (
        df.dropna(subset=list(OUTCOME_COLUMNS))
        .groupBy(*by)
        .agg(F.count("*").alias("n"), F.count_if(is_correct()).alias("n_correct"))
        .withColumn("accuracy", safe_divide("n_correct", "n"))
    )


def accuracy_over_time(df: DataFrame, date_col: str) -> DataFrame:
    """Compute daily :func:`accuracy` and cumulative ``accuracy_to_date``. The window processes one row per day."""
    window = Window.orderBy(date_col)
    cumulative_accuracy = safe_divide(
        F.sum("n_correct").over(window), F.sum("n").over(window)
    )
    return accuracy(df, [date_col]).withColumn("accuracy_to_date", cumulative_accuracy)


def confusion_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` of each observed (label, prediction) pair. Supports streaming DataFrames."""
    return (
        df.dropna(subset=list(OUTCOME_COLUMNS))
        .groupBy(*by, *OUTCOME_COLUMNS)
        .agg(F.count("*").alias("n"))
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand :func:`confusion_counts` into a square, zero-filled matrix for each group.

    The classes are the union of the observed labels and predictions. Each row also includes the
    group's ``n_predicted_classes``.
    """
    return _fill_confusion_matrix(_aggregate_class_labels(counts_df, by), counts_df, by)


def gated_confusion_matrix(
    counts_df: DataFrame, condition: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`confusion_matrix` for groups whose ``n_predicted_classes`` satisfies ``condition``.

    Each remaining group gets one placeholder row with a null label, prediction and count.
    """
    classes_df = _aggregate_class_labels(counts_df, by)
    placeholders_df = classes_df.filter(~condition).drop("classes")
    return _fill_confusion_matrix(
        classes_df.filter(condition), counts_df, by
    ).unionByName(placeholders_df, allowMissingColumns=True)


def cumulative_confusion_matrix(counts_df: DataFrame, date_col: str) -> DataFrame:
    """Compute a cumulative :func:`confusion_matrix` for each day from daily :func:`confusion_counts`.

    Each class is included from the day it first appears. The unpartitioned window processes only one row per day.
    """
    all_dates_window = Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dates_df = (
        counts_df.select(date_col)
        .distinct()
        .withColumn("_days", F.collect_list(date_col).over(all_dates_window))
    )
    dates_df = dates_df.withColumn(
        "_days", F.filter("_days", lambda date: date >= F.col(date_col))
    )
    label_dates_df, prediction_dates_df = (
        counts_df.groupBy(name).agg(F.min(date_col).alias(date_col))
        for name in OUTCOME_COLUMNS
    )
    first_seen_df = label_dates_df.unionByName(
        prediction_dates_df, allowMissingColumns=True
    )
    classes_df = _aggregate_class_labels(
        first_seen_df.join(dates_df, date_col).withColumn(date_col, F.explode("_days")),
        [date_col],
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*OUTCOME_COLUMNS).orderBy(date_col)
    )
    return _fill_confusion_matrix(classes_df, counts_df, [date_col]).withColumn(
        "n", cumulative_count
    )


def pivot_confusion_matrix(matrix_df: DataFrame) -> DataFrame:
    """Pivot a single :func:`confusion_matrix` for display, with labels as rows and predictions as columns."""
    return (
        matrix_df.groupBy("true_label")
        .pivot("prediction")
        .sum("n")
        .orderBy("true_label")
    )


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support from :func:`confusion_counts`.

    Each group has one ``report_line`` per class, plus ``accuracy``, ``macro avg`` and
    ``weighted avg`` rows. Metrics with a zero denominator are reported as 0.
    """
    stack_outcomes_sql = (
        "stack(2, true_label, n, 0L, IF(prediction = true_label, n, 0L), prediction, 0L, n, 0L)"
        " AS (class, support, predicted, correct)"
    )
    class_metrics_df = (
        counts_df.selectExpr(*by, stack_outcomes_sql)
        .groupBy(*by, F.expr("string(class) AS report_line"))
        .agg(*(F.sum(name).alias(name) for name in ("support", "predicted", "correct")))
        .withColumns(
            {
                "precision_score": safe_divide("correct", "predicted", if_empty=0.0),
                "recall_score": safe_divide("correct", "support", if_empty=0.0),
                "f1_score": F.expr("2 * correct / (predicted + support)"),
            }
        )
    )
    summary_formulas = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({score})",
        "weighted avg": "sum({score} * support) / sum(support)",
    }
    summary_structs = [
        F.struct(
            F.lit(summary_name).alias("report_line"),
            *(
                F.expr(formula.format(score=metric)).alias(metric)
                for metric in _METRIC_COLUMNS
            ),
            F.sum("support").alias("support"),
        )
        for summary_name, formula in summary_formulas.items()
    ]
    summary_df = (
        class_metrics_df.groupBy(*by)
        .agg(F.array(*summary_structs).alias("lines"))
        .select(*by, F.inline("lines"))
    )
    return class_metrics_df.select(*summary_df.columns).unionByName(
        summary_df.filter("support > 0")
    )


def _aggregate_class_labels(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    predicted_classes = F.collect_set("prediction")
    return counts_df.groupBy(*by).agg(
        F.array_union(F.collect_set("true_label"), predicted_classes).alias("classes"),
        F.size(predicted_classes).cast("bigint").alias("n_predicted_classes"),
    )


def _fill_confusion_matrix(
    classes_df: DataFrame, counts_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    labels_df = classes_df.withColumn("true_label", F.explode("classes")).repartition(
        *by, "true_label"
    )
    cells_df = labels_df.withColumn("prediction", F.explode("classes"))
    matrix_df = join_null_safe(
        cells_df.drop("classes"), counts_df, [*by, *OUTCOME_COLUMNS], "left"
    ).fillna({"n": 0})
    return matrix_df.select(*by, *OUTCOME_COLUMNS, "n", "n_predicted_classes")
