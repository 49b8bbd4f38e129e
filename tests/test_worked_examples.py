"""Tests that queries on small synthetic tables match hand-calculated results."""

from datetime import UTC, datetime

import pytest

from pergola.domain import flowers, wines
from pergola.plans import monitoring, preparation, storage, validation
from tests.support import NAN, collect_sorted_rows, write_tables


def utc_timestamp(day, hour=12):
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def make_records(columns, *rows, **defaults):
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Return a function that runs a query on the example tables and collects the given columns as sorted rows."""
    wine_defaults = {"wine_type": "red", "quality": 5}
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        wine_assays=[
            *(
                {
                    **dict.fromkeys(wines.MEASURES, float(i)),
                    **wine_defaults,
                    "row_id": i,
                }
                for i in range(1, 6)
            ),
            {**dict.fromkeys(wines.MEASURES, 1.0), **wine_defaults, "row_id": 6},
            {
                **dict.fromkeys(wines.MEASURES, 3.0),
                **wine_defaults,
                "row_id": 7,
                "alcohol": 99.0,
            },
            {
                **dict.fromkeys(wines.MEASURES, 3.0),
                **wine_defaults,
                "row_id": 8,
                "ph": NAN,
            },
        ],
        wine_feature_writes=make_records(
            "write_id wine_key written_at quality label_source",
            (1, 1, utc_timestamp(1), 4, "model"),
            (2, 1, utc_timestamp(3), 5, "panel"),
            (3, 2, utc_timestamp(1), 6, "model"),
            (4, 3, utc_timestamp(3, 0), 7, "panel"),
            (5, 3, utc_timestamp(3, 1), 7, "panel"),
            (6, 4, utc_timestamp(2, 23), None, None),
            **dict.fromkeys(wines.FEATURE_COLUMNS, 1),
        ),
        wine_prediction_log=make_records(
            "entry_id wine_key model_id prediction true_label logged_at",
            (1, 1, 10, 5, 4, "01/02/2025, 00:00:00"),
            (1, 1, 10, 5, 4, "01/02/2025, 00:00:00"),
            (2, 1, 10, 4, 4, "01/01/2025, 13:00:00"),
            (3, 2, 10, 6, 6, "01/02/2025, 00:00:00"),
            (4, 4, 10, 5, None, "01/03/2025, 00:00:00"),
            (5, 9, 99, 5, 5, "01/03/2025, 00:00:00"),
        ),
        model_entries=make_records(
            "model_id model_name model_version created_at accuracy",
            (9, "m", 1, utc_timestamp(1), 0.99),
            (10, "m", 1, utc_timestamp(2), 0.75),
            (11, "m", 2, utc_timestamp(3), 0.75),
            (12, "M", 1, utc_timestamp(3), NAN),
        ),
        flower_history=make_records(
            "row_id sepal_length variety",
            (1, 5.0, "a"),
            (2, 5.0, "a"),
            (3, 5.0, "b"),
            (4, 6.0, "a"),
            (5, 6.0, None),
            **dict.fromkeys(flowers.MEASUREMENT_COLUMNS, 1.0),
        ),
        flower_prediction_log=make_records(
            "entry_id true_label prediction logged_at",
            (1, "a", "a", "01/01/2025, 10:00:00"),
            (2, "a", "b", "01/01/2025, 10:00:00"),
            (2, "a", "b", "01/01/2025, 10:00:00"),
            (3, "c", "c", "01/02/2025, 10:00:00"),
            (4, "a", "a", "01/05/2025, 10:00:00"),
            (5, "a", "d", "01/06/2025, 10:00:00"),
        ),
        wine_arrivals=make_records(
            "arrival_id ph alcohol",
            (1, 3.0, 9.0),
            (2, 5.0, NAN),
            (2, 5.0, NAN),
            (3, 4.0, None),
        ),
        range_rules=make_records(
            "rule_id suite_name column_name min_value max_value",
            (1, "s", " ph", 3.0, 4.0),
            (2, "s", "alcohol", None, 9.0),
            (3, "t", "alcohol", 9.0, None),
            (4, "u", "PH", 0.0, 9.0),
        ),
    )
    return lambda query, columns: collect_sorted_rows(
        query(spark, data_dir), *columns.split()
    )


def test_accuracy_is_grouped_by_current_label_source(worked):
    assert worked(
        monitoring.accuracy_by_label_source,
        "model_id label_source n n_wines n_correct accuracy",
    ) == [
        (10, "model", 1, 1, 1, 1.0),
        (10, "panel", 2, 1, 1, 0.5),
    ]


def test_backlog_contains_unscored_and_updated_wines(worked):
    assert worked(monitoring.scoring_backlog, "wine_key reason") == [
        (1, "rewritten"),
        (3, "unscored"),
    ]


def test_live_accuracy_counts_each_labelled_entry_once(worked):
    columns = "model_id n_entries n_judged live_accuracy registered_accuracy worse"
    assert worked(monitoring.live_versus_registered_accuracy, columns) == [
        (10, 4, 3, 2 / 3, 0.75, True),
        (99, 1, 1, 1.0, None, None),
    ]


def test_registry_keeps_latest_entry_and_breaks_ties_by_highest_version(worked):
    assert worked(
        monitoring.model_registry_lookup,
        "model_name model_version model_id accuracy is_best",
    ) == [
        ("M", 1, 12, None, False),
        ("m", 1, 10, 0.75, False),
        ("m", 2, 11, 0.75, True),
    ]


def test_null_variety_is_not_a_key_conflict(worked):
    columns = "sepal_length n_rows varieties kept_variety n_overruled"
    assert worked(storage.flower_key_conflicts, columns) == [
        (5.0, 3, ["a", "b"], "b", 2)
    ]


def test_each_cleaning_step_removes_one_wine(worked):
    assert worked(
        preparation.cleaning_funnel, "n_rows n_incomplete n_duplicate n_outlier n_kept"
    ) == [(8, 1, 1, 1, 5)]


def test_daily_upsert_outcomes_are_based_on_last_utc_day(worked):
    assert worked(storage.feature_upsert_daily, "wine_key write_id outcome") == [
        (1, 2, "updated"),
        (2, 3, "kept"),
        (3, 5, "inserted"),
        (4, 6, "kept"),
    ]


def test_prediction_log_keeps_last_entry_per_timestamp(worked):
    assert worked(monitoring.prediction_log_by_time, "entry_id n_replaced") == [
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 0),
    ]


def test_confusion_matrix_is_reported_only_on_days_with_three_predicted_varieties(
    worked,
):
    cells = worked(monitoring.flower_monitor_history, "log_day true_label prediction n")
    assert len(cells) == 18
    assert [(day.day, *cell) for day, *cell in cells if cell[-1]] == [
        (2, "a", "a", 1),
        (2, "a", "b", 1),
        (2, "c", "c", 1),
        (5, "a", "a", 2),
        (5, "a", "b", 1),
        (5, "c", "c", 1),
    ]


def test_one_failed_or_unknown_rule_fails_its_suite(worked):
    assert worked(
        validation.rule_table_validation,
        "rule_id status n_checked n_failed suite_passed",
    ) == [
        (1, "failed", 3, 1, False),
        (2, "passed", 1, 0, False),
        (3, "passed", 1, 0, True),
        (4, "unknown_column", 0, 0, False),
    ]
