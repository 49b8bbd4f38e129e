"""Random forests stored as a DataFrame of trees. MLlib trains the top levels and :mod:`branches` the deeper ones."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pergola.models.branches import deepen_trees
from pergola.models.training import TrainingSet
from pergola.models.trees import MAX_DEPTH, materialize_trees
from pergola.runtime import checkpoint, concurrently, new_scratch_path

# Maximum depth trained with MLlib, which keeps every node on the driver and shuffles each node's statistics.
TOP_DEPTH = 13

# The trees are independent, so they are trained in concurrent batches, each with its own seed.
TREES_PER_BATCH = 20
_MAX_CONCURRENT_BATCHES = 8

_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class RandomForest:
    """Fits ``size`` trees on bootstrap samples, using Gini splits over sqrt(n_features) random features."""

    size: int
    max_depth: int
    seed: int

    def grow(
        self, training_sets: Sequence[TrainingSet], depths: Sequence[int]
    ) -> DataFrame:
        """Train the trees for each training set. Only the deepest forest is fitted; shallower ones truncate it."""
        spark = training_sets[0].counts.sparkSession
        training_dfs = concurrently(
            spark, *(partial(labelled_vectors, training) for training in training_sets)
        )

        def fit_batch(cell: int, first_tree: int) -> DataFrame:
            model = self.classifier(training_sets[cell], max(depths), first_tree).fit(
                training_dfs[cell]
            )
            stage = F.col("treeID") + first_tree + 1
            return (
                _extract_mllib_trees(spark, model)
                .withColumns({"cell": F.lit(cell), "stage": stage})
                .drop("treeID")
            )

        batch_starts = range(0, self.size, TREES_PER_BATCH)
        fit_jobs = (
            partial(fit_batch, cell, start)
            for cell in range(len(training_sets))
            for start in batch_starts
        )
        # These tasks are long-running. Using every core would starve the many short jobs of a concurrent boosting fit.
        half_cores = math.ceil(spark.sparkContext.defaultParallelism / 2)
        max_concurrency = min(half_cores * len(training_sets), _MAX_CONCURRENT_BATCHES)
        trees_df = reduce(
            DataFrame.union, concurrently(spark, *fit_jobs, at_once=max_concurrency)
        )
        trees_df = materialize_trees(trees_df.filter(F.col("stage") <= self.size))
        if deep_levels := range(TOP_DEPTH, min(max(depths), MAX_DEPTH)):
            trees_df = materialize_trees(
                deepen_trees(trees_df, training_sets, self.size, deep_levels, self.seed)
            )
        return trees_df.withColumn("depths", F.lit(list(depths)))

    def classifier(
        self, training: TrainingSet, depth: int, first_tree: int
    ) -> RandomForestClassifier:
        """Build the MLlib estimator for the top levels of one batch of trees."""
        # With this many bins, MLlib derives thresholds from all rows and puts one between every two adjacent values.
        n_bins = max(math.isqrt(2 * training.n_rows) + 2, *map(len, training.values))
        return RandomForestClassifier(
            numTrees=TREES_PER_BATCH,
            maxDepth=min(depth, TOP_DEPTH),
            maxBins=n_bins,
            featureSubsetStrategy="sqrt",
            # Caching node IDs avoids traversing from the root, and the trees are too shallow to need checkpointing.
            cacheNodeIds=True,
            checkpointInterval=-1,
            seed=self.seed + (first_tree << 32),
        )


def labelled_vectors(training: TrainingSet) -> DataFrame:
    """Return one row per training example, partitioned and sorted by value so the bootstrap is deterministic."""
    examples_df = training.one_by_one()
    n_partitions = math.ceil(training.n_rows / _ROWS_PER_TASK)
    sorted_df = examples_df.repartitionById(
        n_partitions, F.hash(*examples_df.columns)
    ).sortWithinPartitions(*examples_df.columns)
    # With the class count in the metadata, MLlib skips inferring it and does not apply its 100-class limit.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(training.classes.labels)}
    }
    label = F.col("class_no").cast("double").alias("label", metadata=label_metadata)
    return checkpoint(
        sorted_df.select(array_to_vector(F.col("vector")).alias("features"), label)
    )


def _extract_mllib_trees(
    spark: SparkSession, model: RandomForestClassificationModel
) -> DataFrame:
    """Convert MLlib's saved node table to one row per tree. Each node casts one vote for its majority class."""
    path = new_scratch_path(spark, "grove")
    model.save(path)
    node_expr = """struct(
        nodeData.id,
        nodeData.split.featureIndex AS feature,
        coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold,
        nodeData.leftChild AS left,
        nodeData.rightChild AS right,
        nodeData.prediction AS target,
        1F AS score
    )"""
    return (
        spark.read.parquet(f"{path}/data")
        .groupBy("treeID")
        .agg(F.expr(f"sort_array(collect_list({node_expr})) AS nodes"))
        .select(
            "treeID",
            *(
                f"nodes.{name}"
                for name in ("feature", "threshold", "left", "right", "target", "score")
            ),
        )
    )
