"""Fitted random forest and gradient boosting models, stored as a DataFrame of trees, and their scoring logic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pergola.models.boosting import GradientBoosting
from pergola.models.forest import RandomForest
from pergola.models.training import LabelIndex, TrainingSet, feature_vector
from pergola.models.trees import MAX_DEPTH, TREE_SCHEMA, TreeRouter, Tree, to_matrix
from pergola.operators.cells import stream_model_by_cell
from pergola.operators.cleaning import is_complete
from pergola.operators.joins import MAX_BROADCAST_BYTES, lookup
from pergola.runtime import checkpoint
from pergola.sources.literal import create_literal_df

Learner = RandomForest | GradientBoosting

# Batch size small enough for the vectors to stay in the CPU cache during tree traversal.
_VECTORS_AT_ONCE = 8_000


def grow_trees(
    learner: Learner, training_sets: Sequence[TrainingSet], depths: Sequence[int]
) -> DataFrame:
    """Train a DataFrame of trees for the given training sets and depths. Empty training sets produce no trees."""
    schema = StructType.fromDDL(TREE_SCHEMA)
    nonempty_cells = [
        cell for cell, training in enumerate(training_sets) if len(training.values[0])
    ]
    if not nonempty_cells:
        return create_literal_df(training_sets[0].counts.sparkSession, [], schema)
    trees_df = learner.grow([training_sets[cell] for cell in nonempty_cells], depths)
    trees_df = trees_df.withColumn(
        "cell", F.get(F.lit(nonempty_cells), F.col("cell").cast("int"))
    )
    return trees_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )


def staged_scores(
    tree_batches: Iterable[pa.Table],
    vectors: pa.ChunkedArray,
    depths: Sequence[int],
    n_classes: int,
) -> Iterator[dict[int, np.ndarray]]:
    """After each stage, yield each depth's cumulative scores by class and vector, truncating its trees to that depth.

    The trees must be sorted by stage. Each tree is traversed once, even if several depths share it.
    """
    matrix, current_stage = to_matrix(vectors), 1
    totals = {
        min(depth, MAX_DEPTH): np.zeros((n_classes, len(matrix))) for depth in depths
    }
    scores_by_depth = {depth: totals[min(depth, MAX_DEPTH)] for depth in depths}
    vector_indices = np.arange(len(matrix))
    for trees in tree_batches:
        for tree_idx, (stage, tree_depths) in enumerate(
            zip(trees["stage"].to_pylist(), trees["depths"].to_pylist())
        ):
            if stage > current_stage:
                yield scores_by_depth
                current_stage += 1
            tree = Tree.of(trees, tree_idx)
            router = TreeRouter(tree.feature, tree.threshold, tree.left, tree.right)
            class_offsets = tree.target * np.intp(len(matrix))
            node_scores = tree.score.astype(float)
            limits = sorted(
                {
                    min(depth, MAX_DEPTH)
                    for depth in tree_depths
                    if depth in scores_by_depth
                }
            )
            for start in range(0, len(matrix), _VECTORS_AT_ONCE):
                chunk = slice(start, start + _VECTORS_AT_ONCE)
                node_ids = 0
                for current_depth, limit in zip([0, *limits], limits):
                    node_ids = router.descend(
                        matrix[chunk], node_ids, limit - current_depth
                    )
                    np.add.at(
                        totals[limit].ravel(),
                        class_offsets.take(node_ids) + vector_indices[chunk],
                        node_scores.take(node_ids),
                    )
    yield scores_by_depth


@dataclass
class TreeEnsemble:
    """A fitted random forest or gradient boosting model."""

    kind: ClassVar[str] = "trees"

    trees: DataFrame
    features: Sequence[str]
    classes: LabelIndex
    max_depth: int

    @classmethod
    def fit(cls, training: TrainingSet, learner: Learner) -> TreeEnsemble:
        """Fit on the training rows. The result depends only on the data and the learner's settings."""
        trees_df = grow_trees(learner, [training], [learner.max_depth])
        return cls(trees_df, training.features, training.classes, learner.max_depth)

    def to_saved(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the DataFrame and JSON settings to store in the model registry."""
        return self.trees, {
            "features": list(self.features),
            "classes": vars(self.classes),
            "max_depth": self.max_depth,
        }

    @classmethod
    def from_saved(cls, table: DataFrame, settings: dict[str, Any]) -> TreeEnsemble:
        """Restore a model from the output of :meth:`to_saved`."""
        return cls(
            table,
            settings["features"],
            LabelIndex(**settings["classes"]),
            settings["max_depth"],
        )

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the predicted class as a column; null if a feature is missing or the training set was empty."""
        return self.decide(rows).attach(rows, name)

    def decide(self, rows: DataFrame) -> PredictionLookup:
        """Score each distinct feature vector in ``rows`` once and return the predictions as a lookup table."""
        depth = self.max_depth
        n_classes = len(self.classes.labels)

        def classify(
            vector_batch: pa.Table, tree_batches: Iterator[pa.Table]
        ) -> pa.Table:
            *_, scores = staged_scores(
                tree_batches, vector_batch["vector"], [depth], n_classes
            )
            return pa.table(
                {
                    "_vector": vector_batch["vector"],
                    "_class_no": scores[depth].argmax(axis=0),
                }
            )

        valid_df = rows.filter(is_complete(rows, self.features) & F.lit(n_classes > 0))
        vectors_df = (
            valid_df.select(feature_vector(self.features))
            .distinct()
            .withColumn("cell", F.lit(0))
        )
        schema = StructType.fromDDL("_vector array<double>, _class_no int")
        predictions_df = checkpoint(
            stream_model_by_cell(vectors_df, self.trees, ["stage"], classify, schema)
        )
        return PredictionLookup(
            self, predictions_df, predictions_df.count() * 8 * (len(self.features) + 6)
        )


@dataclass(frozen=True)
class PredictionLookup:
    """Lookup table from feature vector to predicted class, with its estimated size in bytes."""

    model: TreeEnsemble
    by_vector: DataFrame
    n_bytes: int

    def attach(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Left-join the predicted classes onto ``rows`` by feature vector."""
        keyed_df = rows.withColumn("_vector", feature_vector(self.model.features))
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            joined_df = keyed_df.join(F.broadcast(self.by_vector), "_vector", "left")
        else:
            joined_df = lookup(
                keyed_df, self.by_vector, on=["_vector"], spread_by=rows.columns
            )
        return joined_df.withColumn(
            name, self.model.classes.label_of("_class_no")
        ).drop("_vector", "_class_no")
