"""Production model monitoring queries over the prediction logs and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.domain import wines
from pergola.functions.numeric import finite, safe_divide
from pergola.functions.times import utc_day
from pergola.jobs.definitions import WINE_PREDICTIONS, WRITE_ORDER_COLUMNS
from pergola.jobs.monitoring import (
    FLOWER_MONITOR,
    WINE_MONITOR,
    dated_outcomes,
    recent_entries,
    with_logged_time,
)
from pergola.operators import evaluation
from pergola.operators.joins import lookup
from pergola.plans.inputs import read_current_wines
from pergola.runtime import checkpoint
from pergola.sources.tables import (
    BIGINT,
    STRING,
    TIMESTAMP,
    read_deduplicated,
    read_table,
    build_schema,
)
from pergola.store import FeatureStore, TableSpec
from pergola.store.registry import resolve_latest_entries

FLOWER_LOG_BY_TIME = TableSpec(
    name="flower_predictions_by_time",
    version=1,
    schema=build_schema(
        {
            "logged_at": STRING,
            "logged_time": TIMESTAMP,
            "entry_id": BIGINT,
            "prediction": STRING,
            "true_label": STRING,
        }
    ),
    primary_key=("logged_at",),
    order_by=("entry_id",),
    description="The last flower prediction of each second",
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a square, zero-filled confusion matrix of all logged wine quality predictions."""
    counts = checkpoint(evaluation.confusion_counts(_read_wine_log(spark, data_dir)))
    return evaluation.confusion_matrix(counts).drop("n_predicted_classes")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wine model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    counts = checkpoint(
        evaluation.confusion_counts(
            _read_wine_log(spark, data_dir), ["model_id"]
        ).dropna()
    )
    return evaluation.classification_report(counts, ["model_id"])


def wine_monitor_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wine model's captioned confusion matrix, or a notice until it has predicted two classes."""
    counts = checkpoint(
        evaluation.confusion_counts(
            _read_wine_log(spark, data_dir), ["model_id"]
        ).dropna()
    )
    return evaluation.gated_confusion_matrix(
        counts, WINE_MONITOR.is_ready(), ["model_id"]
    ).selectExpr(
        "*",
        "'True Quality: ' || string(true_label) AS row_caption",
        "'Pred Quality: ' || string(prediction) AS column_caption",
    )


def flower_monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative flower confusion matrix per day, once three varieties have been predicted."""
    entries = dated_outcomes(
        read_table(spark, data_dir, "flower_prediction_log")
    ).distinct()
    counts = checkpoint(evaluation.confusion_counts(entries, ["log_day"]))
    return (
        evaluation.cumulative_confusion_matrix(counts, "log_day")
        .filter(FLOWER_MONITOR.is_ready())
        .drop("n_predicted_classes")
    )


def daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative accuracy of the wine predictions."""
    entries = dated_outcomes(
        read_table(spark, data_dir, "wine_prediction_log")
    ).distinct()
    return evaluation.accuracy_over_time(entries, "log_day")


def predictions_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each logged wine prediction to the current quality label for its key."""
    return _join_log_to_current_wines(
        spark, data_dir, ["prediction"], [wines.LABEL], "left"
    ).selectExpr(
        "entry_id",
        wines.KEY_COLUMN,
        "prediction",
        "coalesce(key_found, false) AS key_found",
        "quality AS stored_label",
        "prediction = quality AS is_correct",
    )


def accuracy_by_label_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and label source.

    For model-generated labels, accuracy only measures agreement between two models.
    """
    joined_df = _join_log_to_current_wines(
        spark,
        data_dir,
        ["model_id", "prediction"],
        [wines.LABEL, "label_source"],
        "inner",
    )
    return (
        joined_df.dropna(subset=["prediction", wines.LABEL])
        .groupBy("model_id", "label_source")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct(wines.KEY_COLUMN).alias("n_wines"),
            F.expr("count_if(prediction = quality) AS n_correct"),
        )
        .withColumn("accuracy", safe_divide("n_correct", "n"))
    )


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wines with complete features that are unscored or were updated since their last prediction."""
    last_scored_df = (
        with_logged_time(
            read_table(spark, data_dir, "wine_prediction_log").dropna(
                subset=["prediction"]
            )
        )
        .groupBy(wines.KEY_COLUMN)
        .agg(F.max("logged_time").alias("last_scored_at"))
    )
    return (
        read_current_wines(spark, data_dir, *wines.FEATURE_COLUMNS)
        .dropna(subset=list(wines.FEATURE_COLUMNS))
        .join(last_scored_df, wines.KEY_COLUMN, "left")
        .filter("last_scored_at IS NULL OR written_at > last_scored_at")
        .selectExpr(
            wines.KEY_COLUMN,
            "written_at",
            "last_scored_at",
            "IF(last_scored_at IS NULL, 'unscored', 'rewritten') AS reason",
        )
    )


def prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the wine log's earlier days, append the latest day, and quarantine unparseable timestamps."""
    log_df = checkpoint(
        with_logged_time(read_table(spark, data_dir, "wine_prediction_log"))
    )
    day = F.unix_date(utc_day("logged_time"))
    is_latest_day = F.coalesce(day == log_df.agg(F.max(day)).first()[0], F.lit(False))

    store = FeatureStore.scratch(spark)
    WINE_MONITOR.append_entries(store, log_df.filter(~is_latest_day))
    WINE_MONITOR.append_entries(store, log_df.filter(is_latest_day))
    return (
        store.table(WINE_PREDICTIONS.name)
        .read()
        .drop("logged_at")
        .withColumn("appended", is_latest_day)
    )


def prediction_log_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flower log keyed by its timestamp string and count the entries overwritten per key."""
    log_df = read_table(spark, data_dir, "flower_prediction_log")
    table = FeatureStore.scratch(spark).get_or_create_table(FLOWER_LOG_BY_TIME)
    table.upsert(with_logged_time(log_df))
    replaced_counts = log_df.groupBy("logged_at").agg(
        (F.count_distinct("entry_id") - 1).alias("n_replaced")
    )
    return table.read().join(replaced_counts, "logged_at")


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most recent entries of each prediction log, ranked newest first."""
    wine_entries, flower_entries = (
        recent_entries(
            with_logged_time(read_table(spark, data_dir, f"{name}_prediction_log"))
        ).selectExpr(
            f"'{name}' AS log_name",
            "place",
            "entry_id",
            "logged_time",
            "string(prediction) AS prediction",
            "string(true_label) AS true_label",
        )
        for name in (WINE_MONITOR.name, FLOWER_MONITOR.name)
    )
    return wine_entries.unionByName(flower_entries)


def model_registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registry entry per model name and version, identifying the most accurate per name."""
    return resolve_latest_entries(read_table(spark, data_dir, "model_entries"))


def live_versus_registered_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy in the prediction log with its registered test accuracy."""
    is_correct = evaluation.is_correct()
    live_metrics = (
        _read_wine_log(spark, data_dir)
        .dropna(subset=["model_id"])
        .groupBy("model_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.count(is_correct).alias("n_judged"),
            safe_divide(F.count_if(is_correct), F.count(is_correct)).alias(
                "live_accuracy"
            ),
        )
    )
    registered_metrics = (
        read_table(spark, data_dir, "model_entries")
        .select("model_id", "model_name", "model_version", finite("accuracy"))
        .withColumnRenamed("accuracy", "registered_accuracy")
    )
    return registered_metrics.join(live_metrics, "model_id", "right").withColumn(
        "worse", F.expr("live_accuracy < registered_accuracy")
    )


def _read_wine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated(spark, data_dir, "wine_prediction_log")


def _join_log_to_current_wines(
    spark: SparkSession,
    data_dir: str,
    log_columns: list[str],
    wine_columns: list[str],
    how: str,
) -> DataFrame:
    """Join each log entry to its current wine, using ``lookup`` because one hot key skews the log."""
    entries = checkpoint(
        _read_wine_log(spark, data_dir).select(
            "entry_id", wines.KEY_COLUMN, *log_columns
        )
    )
    current_wines = (
        read_current_wines(spark, data_dir, *wine_columns)
        .drop(*WRITE_ORDER_COLUMNS)
        .withColumn("key_found", F.lit(True))
    )
    return lookup(
        entries, current_wines, on=[wines.KEY_COLUMN], spread_by=["entry_id"], how=how
    )
