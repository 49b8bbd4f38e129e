"""Training and daily scoring jobs for the flower classifier."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.domain import flowers
from pergola.jobs.definitions import (
    ARRIVAL,
    FLOWER_MODEL_NAME,
    FLOWER_NEIGHBOURS,
    FLOWERS_VIEW,
    HISTORY,
)
from pergola.jobs.flower_features import to_table_schema
from pergola.jobs.holdout import Evaluation, evaluate
from pergola.jobs.monitoring import FLOWER_MONITOR
from pergola.models.neighbours import KnnModel
from pergola.operators.splitting import is_test
from pergola.runtime import checkpoint
from pergola.sources.tables import DOUBLE, STRING, build_schema
from pergola.store import FeatureStore
from pergola.store.registry import RegisteredModel


def train(store: FeatureStore) -> DataFrame:
    """Snapshot the view, fit on the training split, evaluate, and register the next model version.

    Returns the labelled test rows with their ``prediction``.
    """
    view = store.get_or_create_view(FLOWERS_VIEW)
    snapshot = store.snapshots.write(view).rows
    trainable_df = snapshot.filter(view.is_trainable(snapshot))
    model = fit(trainable_df.filter(~is_test()))
    predictions = checkpoint(model.predict(trainable_df.filter(is_test())))
    _register(store, model, evaluate(predictions, flowers.LABEL_COLUMN), version=None)
    return predictions


def fit(train_df: DataFrame, distinct_points: bool = False) -> KnnModel:
    """Fit the k-NN classifier on rows with the flower table schema.

    Distance ties are broken in favour of historical records, then by the smaller id.
    """
    tie_breaker = F.struct(
        (F.col("origin") != HISTORY).alias("is_added"), "origin_id", "origin"
    )
    keyed_df = train_df.withColumn("flower", tie_breaker)
    return KnnModel.fit(
        keyed_df,
        flowers.MEASUREMENT_COLUMNS,
        flowers.LABEL_COLUMN,
        "flower",
        FLOWER_NEIGHBOURS,
        distinct_points=distinct_points,
    )


def load_or_train(store: FeatureStore, version: int | None = None) -> RegisteredModel:
    """Load a model version (default: latest). If no versions exist, first train one on all stored flowers."""
    if not store.models.versions(FLOWER_MODEL_NAME):
        # The measurements are the table's primary key, so the points are already distinct.
        model = fit(store.get_or_create_view(FLOWERS_VIEW).read(), distinct_points=True)
        _register(store, model, Evaluation(None, {}), version)
    return store.models.load(FLOWER_MODEL_NAME, version)


def score_new_records(
    store: FeatureStore,
    incoming_df: DataFrame,
    version: int | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Classify complete incoming records, log those not already logged, and refresh the monitoring reports."""
    return _score(
        store,
        to_table_schema(incoming_df, ARRIVAL, "arrival_id").distinct(),
        version,
        run_time,
    )


def score_stored(
    store: FeatureStore, version: int | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Score the flowers added to the table since the backfill, as in :func:`score_new_records`."""
    stored_df = store.get_or_create_view(FLOWERS_VIEW).read()
    return _score(
        store, stored_df.filter(F.col("origin") != HISTORY), version, run_time
    )


def _score(
    store: FeatureStore, df: DataFrame, version: int | None, run_time: datetime | None
) -> DataFrame:
    registered_model = load_or_train(store, version)
    predictions = (
        registered_model.model.predict(df)
        .drop(*flowers.MEASUREMENT_COLUMNS)
        .withColumnRenamed(flowers.LABEL_COLUMN, "true_label")
    )
    return FLOWER_MONITOR.record(
        store, predictions, registered_model.model_id, run_time
    )


def _register(
    store: FeatureStore, model: KnnModel, evaluation: Evaluation, version: int | None
) -> None:
    store.models.register(
        FLOWER_MODEL_NAME,
        model,
        version=version,
        inputs=build_schema(dict.fromkeys(flowers.MEASUREMENT_COLUMNS, DOUBLE)),
        outputs=build_schema({flowers.LABEL_COLUMN: STRING}),
        accuracy=evaluation.accuracy,
        description="Predicts a flower's variety from its two nearest known flowers",
        reports=evaluation.reports,
    )
