"""Nearest-neighbour search and classification for flowers and wines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.domain import flowers, wines
from pergola.jobs import flower_features, flower_model, wine_tuning
from pergola.jobs.definitions import (
    FLOWER_MODEL_NAME,
    ORIGIN_KEY,
    WINE_NEIGHBOURS,
    WRITE_ORDER_COLUMNS,
)
from pergola.jobs.holdout import CLASSIFICATION_REPORT
from pergola.models.neighbours import KnnModel, majority_vote
from pergola.operators.joins import join_summary
from pergola.plans.inputs import (
    FEATURES_AND_LABEL,
    read_current_wines,
    read_latest_flowers,
    read_wines_with_split,
)
from pergola.runtime import checkpoint
from pergola.sources.tables import read_deduplicated, read_table
from pergola.store import FeatureStore

# Maximum ratio of an approximate neighbour's distance to the exact neighbour's distance.
APPROXIMATION_SLACK = 1.1


def flower_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the flower classifier; return its predictions on the test set."""
    store = FeatureStore.scratch(spark)
    flower_features.backfill(store, read_table(spark, data_dir, "flower_history"))
    return flower_model.train(store).select(
        F.col("origin_id").alias("row_id"), flowers.LABEL_COLUMN, "prediction"
    )


def flower_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the flower classifier; return the classification report saved with it."""
    store = FeatureStore.scratch(spark)
    flower_features.backfill(store, read_table(spark, data_dir, "flower_history"))
    flower_model.train(store)
    return store.models.load(FLOWER_MODEL_NAME).report(CLASSIFICATION_REPORT)


def flower_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history, upsert the arrivals and retrain; score the new test set with both model versions."""
    store = FeatureStore.scratch(spark)
    flower_features.backfill(store, read_table(spark, data_dir, "flower_history"))
    flower_model.train(store)
    flower_features.upsert_valid_batches(
        store, read_table(spark, data_dir, "flower_arrivals")
    )
    test_df = flower_model.train(store).drop("prediction")
    for version, prediction_col in ((1, "old_prediction"), (2, "new_prediction")):
        model = store.models.load(FLOWER_MODEL_NAME, version).model
        test_df = model.predict(test_df).withColumnRenamed("prediction", prediction_col)
    return test_df.select(
        *ORIGIN_KEY, flowers.LABEL_COLUMN, "old_prediction", "new_prediction"
    )


def flower_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new flower's two nearest labelled neighbours, which explain its prediction."""
    return _find_flower_neighbours(spark, data_dir, slack=1.0)


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two approximate nearest neighbours per new flower, pruning more of the search space."""
    return _find_flower_neighbours(spark, data_dir, APPROXIMATION_SLACK).drop(
        flowers.LABEL_COLUMN
    )


def wine_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled wine's quality by majority vote of its four nearest labelled neighbours."""
    features = list(wines.FEATURE_COLUMNS)
    current_df = read_current_wines(spark, data_dir, *FEATURES_AND_LABEL).drop(
        *WRITE_ORDER_COLUMNS
    )
    complete_df = checkpoint(current_df.dropna(subset=features))
    model = KnnModel.fit(
        complete_df, features, wines.LABEL, wines.KEY_COLUMN, WINE_NEIGHBOURS
    )

    # Binning produces duplicate feature vectors, so search only once per distinct vector.
    unlabelled_df = complete_df.filter(F.col(wines.LABEL).isNull())
    predictions = (
        model.search(unlabelled_df.select(*features).distinct())
        .filter("size(neighbours) > 0")
        .withColumn("winner", majority_vote(F.col("neighbours.label")))
        .selectExpr(
            *features,
            "winner.label AS prediction",
            "winner.votes",
            "neighbours.id AS neighbour_keys",
        )
    )
    scored_df = join_summary(
        unlabelled_df,
        predictions,
        on=features,
        spread_by=[wines.KEY_COLUMN],
        how="inner",
    )
    return scored_df.select(wines.KEY_COLUMN, "prediction", "votes", "neighbour_keys")


def wine_knn_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-NN classifier's training and test accuracy for a sweep of k from 2 to 12."""
    return wine_tuning.sweep_neighbours(read_wines_with_split(spark, data_dir))


def _find_flower_neighbours(
    spark: SparkSession, data_dir: str, slack: float
) -> DataFrame:
    arrivals = read_deduplicated(spark, data_dir, "flower_arrivals").select(
        "arrival_id", *flowers.MEASUREMENT_COLUMNS
    )
    neighbours = flower_model.fit(read_latest_flowers(spark, data_dir)).search(
        arrivals, slack
    )
    return neighbours.select(
        "arrival_id", F.posexplode("neighbours").alias("index", "neighbour")
    ).selectExpr(
        "arrival_id",
        "index + 1 AS place",
        "neighbour.id.origin_id AS row_id",
        "neighbour.label AS variety",
        "neighbour.distance",
    )
