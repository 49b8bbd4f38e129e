import pytest
from pyspark.sql import functions as F

from pergola.operators import evaluation
from pergola.sources.literal import create_literal_df
from tests.support import collect_sorted_rows


@pytest.fixture
def outcomes(spark):
    rows = [(1, 1), (1, 2), (2, 2), (2, 2), (3, 2), (None, 4), (5, None)]
    return create_literal_df(spark, rows, "true_label int, prediction int")


def test_confusion_matrix_has_zero_column_for_unpredicted_class(outcomes):
    matrix_df = evaluation.confusion_matrix(evaluation.confusion_counts(outcomes))
    assert collect_sorted_rows(evaluation.pivot_confusion_matrix(matrix_df)) == [
        (1, 1, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 1, 0),
    ]


def test_accuracy_ignores_rows_without_label_or_prediction(outcomes):
    assert collect_sorted_rows(evaluation.accuracy(outcomes)) == [(5, 3, 0.6)]


def test_classification_report_matches_expected_metrics(outcomes):
    report = collect_sorted_rows(
        evaluation.classification_report(evaluation.confusion_counts(outcomes))
    )
    expected = [
        ("1", 1, 0.5, 2 / 3, 2),
        ("2", 0.5, 1, 2 / 3, 2),
        ("3", 0, 0, 0, 1),
        ("accuracy", 0.6, 0.6, 0.6, 5),
        ("macro avg", 0.5, 0.5, 4 / 9, 5),
        ("weighted avg", 0.6, 0.6, 8 / 15, 5),
    ]
    assert report == [pytest.approx(row) for row in expected]


def test_too_few_predicted_classes_return_placeholder_row(outcomes):
    def collect_confusion_matrix(df, min_classes):
        has_enough_classes = F.col("n_predicted_classes") >= min_classes
        return collect_sorted_rows(
            evaluation.gated_confusion_matrix(
                evaluation.confusion_counts(df), has_enough_classes
            )
        )

    assert len(collect_confusion_matrix(outcomes, 2)) == 9
    assert collect_confusion_matrix(outcomes, 3) == [(None, None, None, 2)]
    assert collect_confusion_matrix(outcomes.limit(0), 2) == [(None, None, None, 0)]
