from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from pergola.domain import wines
from pergola.jobs.definitions import WINE_LABELLER
from pergola.models import boosting, ensembles
from pergola.models.boosting import GradientBoosting
from pergola.models.ensembles import TreeEnsemble
from pergola.models.forest import TREES_PER_BATCH, RandomForest, labelled_vectors
from pergola.models.neighbours import KnnModel
from pergola.models.training import TrainingSet
from pergola.plans.inputs import read_trainable_wines
from pergola.sources.literal import create_literal_df
from pergola.store import NotFoundError
from tests.support import NAN, collect_sorted_rows

FEATURES = ["a", "b", "c", "d", "smooth"]
SCHEMA = "id int, held boolean, a int, b int, c int, d int, smooth double, label string"
FOREST = RandomForest(size=30, max_depth=8, seed=1)
BOOSTING = GradientBoosting(size=20, max_depth=6, seed=1)

parametrize_learners = pytest.mark.parametrize(
    "learner", [FOREST, BOOSTING], ids=["forest", "boosting"]
)


@pytest.fixture(scope="module")
def rows(spark):
    """Generate a three-class dataset with a feature interaction and 10% randomly assigned labels."""
    rng, n = np.random.default_rng(0), 6000
    (a, b, c, d), smooth = rng.integers(1, 5, (4, n)), rng.normal(size=n)
    label = np.where(
        rng.random(n) < 0.1,
        rng.integers(0, 3, n),
        (a > b).astype(int) + (c + 2 * smooth > 3),
    )
    columns = (
        np.arange(n),
        np.arange(n) % 4 == 0,
        a,
        b,
        c,
        d,
        smooth,
        np.array(["x", "y", "z"])[label],
    )
    return create_literal_df(
        spark, zip(*(column.tolist() for column in columns)), SCHEMA
    ).checkpoint()


def make_training_set(rows):
    return TrainingSet.from_rows(rows.filter("NOT held"), FEATURES, "label")


@pytest.fixture(scope="module")
def training(rows):
    return make_training_set(rows)


@pytest.fixture(scope="module")
def forest(training):
    return TreeEnsemble.fit(training, FOREST)


def collect_predictions(model, rows):
    return collect_sorted_rows(model.predict(rows), "id", "prediction")


def depth_of(tree, node=0):
    return (
        0
        if tree.feature[node] < 0
        else 1
        + max(depth_of(tree, children[node]) for children in (tree.left, tree.right))
    )


def held_out_accuracy(model, rows):
    return (
        model.predict(rows.filter("held"))
        .agg(F.expr("avg(int(prediction = label))"))
        .first()[0]
    )


@parametrize_learners
def test_ensembles_reach_target_accuracy_within_max_depth(training, rows, learner):
    model = TreeEnsemble.fit(training, learner)
    trees = model.trees.collect()
    assert len(trees) == learner.size * (3 if learner is BOOSTING else 1)
    assert max(map(depth_of, trees)) == learner.max_depth
    assert held_out_accuracy(model, rows) > 0.88


def test_forest_accuracy_is_comparable_to_mllib(forest, rows):
    vectors_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows
    )
    vectors_df = vectors_df.withColumn(
        "label", F.expr("double(ascii(label) - ascii('x'))")
    )
    mllib_classifier = RandomForestClassifier(
        numTrees=FOREST.size, maxDepth=FOREST.max_depth, seed=1
    )
    mllib_model = mllib_classifier.fit(vectors_df.filter("NOT held"))
    assert (
        held_out_accuracy(forest, rows)
        > mllib_model.evaluate(vectors_df.filter("held")).accuracy - 0.02
    )


def test_model_is_independent_of_partitioning_and_test_labels(
    forest, rows, many_partitions
):
    relabelled_df = rows.withColumn(
        "label", F.expr("IF(held, 'other', label)")
    ).repartition(7)
    refitted_model = TreeEnsemble.fit(make_training_set(relabelled_df), FOREST)
    assert collect_predictions(refitted_model, rows) == collect_predictions(
        forest, rows
    )


def test_stored_tree_predictions_match_mllib(training, rows):
    single_tree_learner = replace(FOREST, size=1)
    mllib_tree = (
        single_tree_learner.classifier(
            training, single_tree_learner.max_depth, first_tree=0
        )
        .fit(labelled_vectors(training))
        .trees[0]
    )
    scored_df = mllib_tree.transform(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    )
    expected = [
        (row_id, "xyz"[int(class_no)])
        for row_id, class_no in collect_sorted_rows(scored_df, "id", "prediction")
    ]
    assert (
        collect_predictions(TreeEnsemble.fit(training, single_tree_learner), rows)
        == expected
    )


def test_wine_forest_root_splits_use_different_features(spark, medium_tables):
    training = TrainingSet.from_rows(
        read_trainable_wines(spark, medium_tables), wines.FEATURE_COLUMNS, wines.LABEL
    )
    trees_df = TreeEnsemble.fit(
        training, replace(WINE_LABELLER.learner, size=TREES_PER_BATCH)
    ).trees
    assert trees_df.selectExpr("feature[0]").distinct().count() >= 4


@parametrize_learners
def test_learns_label_determined_by_rare_feature_value(spark, learner):
    noise_exprs = [f"id div {4**i} % 4 AS n{i}" for i in range(6)]
    df = spark.range(8192).selectExpr(
        "IF(id % 271 = 0, 2, 1 + 2 * (id % 3 % 2)) AS code", *noise_exprs
    )
    features = df.columns
    df = df.withColumn("label", F.expr("code = 2"))
    assert df.filter("label").count() < df.distinct().count() / 200
    model = TreeEnsemble.fit(
        TrainingSet.from_rows(df, features, "label"), replace(learner, max_depth=13)
    )
    assert model.predict(df).filter("prediction <> label").isEmpty()


@parametrize_learners
def test_supports_many_features_and_classes(spark, learner):
    feature_exprs = (f"id * {i + 1} % 101 AS f{i}" for i in range(63))
    df = spark.range(1010).selectExpr("id % 101 AS label", *feature_exprs)
    training = TrainingSet.from_rows(df, df.columns[1:], "label")
    model = TreeEnsemble.fit(training, replace(learner, size=5, max_depth=30))
    assert (
        model.predict(df).agg(F.expr("avg(int(prediction = label))")).first()[0] > 0.5
    )


def test_downsampling_preserves_class_proportions(rows):
    def count_rows_per_class(max_rows):
        counts_df = TrainingSet.from_rows(rows, FEATURES, "label", max_rows).counts
        return np.array(collect_sorted_rows(counts_df.groupBy("class_no").sum("n")))[
            :, 1
        ]

    assert count_rows_per_class(6000).sum() == 6000 and count_rows_per_class(
        2000
    ) == pytest.approx(count_rows_per_class(6000) / 3, rel=0.1)


def test_predictions_are_unchanged_without_broadcast(
    forest, rows, many_partitions, monkeypatch
):
    expected = collect_predictions(forest, rows)
    monkeypatch.setattr(ensembles, "MAX_BROADCAST_BYTES", 0)
    assert collect_predictions(forest, rows) == expected


def test_scores_unseen_values_and_predicts_null_for_missing_features(spark, forest):
    edge_case_rows = [
        (0, True, 99, -99, 99, 0, 1e9, None),
        (1, True, None, 1, 1, 1, 0.0, None),
        (2, True, 1, 1, 1, 1, NAN, None),
    ]
    assert collect_predictions(
        forest, create_literal_df(spark, edge_case_rows, SCHEMA)
    ) == [(0, "z"), (1, None), (2, None)]


@parametrize_learners
def test_single_training_row_predicts_its_label_and_empty_training_set_predicts_null(
    rows, learner
):
    label = rows.filter("id = 0").first().label
    for train_df, expected in ((rows.filter("id = 0"), label), (rows.limit(0), None)):
        model = TreeEnsemble.fit(
            TrainingSet.from_rows(train_df, FEATURES, "label"), learner
        )
        assert collect_sorted_rows(
            model.predict(rows).select("prediction").distinct()
        ) == [(expected,)]


def test_boosted_stump_uses_best_split_and_newton_step(spark):
    df = spark.range(40).selectExpr(
        "id % 2 AS noise", "id div 20 AS signal", "id div 20 AS label"
    )
    training = TrainingSet.from_rows(df, ["noise", "signal"], "label")
    tree = (
        TreeEnsemble.fit(training, GradientBoosting(size=1, max_depth=1, seed=0))
        .trees.filter("target[0] = 0")
        .first()
    )
    step = 0.1 * (20 * 0.5) / (20 * 0.25 + 1)
    assert (tree.feature, tree.threshold[0]) == ([1, -1, -1], 0)
    assert tree.score[1:] == pytest.approx(np.log(20.5) + np.array([step, -step]))


def test_boosted_trees_are_independent_of_block_size(training, monkeypatch):
    learner = replace(BOOSTING, size=4)
    expected = collect_sorted_rows(TreeEnsemble.fit(training, learner).trees)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 600)
    assert collect_sorted_rows(TreeEnsemble.fit(training, learner).trees) == expected


def test_model_registry_round_trip(store, forest, rows):
    knn_model = KnnModel.fit(rows, FEATURES, "label", "id", k=3)
    metadata = {
        "inputs": rows.select(*FEATURES).schema,
        "outputs": rows.select("label").schema,
        "description": "Test",
    }
    reports = {"sizes": rows.groupBy("held").count()}
    assert store.models.register("m", knn_model, accuracy=0.1, **metadata) == 1
    assert store.models.register("m", knn_model, accuracy=0.2, **metadata) == 2
    store.models.register(
        "m",
        forest,
        accuracy=0.3,
        version=1,
        reports=reports,
        extras={"k": 1},
        **metadata,
    )

    first = store.models.load("m", 1)
    latest = store.models.load("m")
    assert (first.accuracy, first.input_columns, first.extras, latest.version) == (
        0.3,
        FEATURES,
        {"k": 1},
        2,
    )
    assert collect_predictions(first.model, rows) == collect_predictions(forest, rows)
    assert collect_predictions(latest.model, rows) == collect_predictions(
        knn_model, rows
    )
    assert collect_sorted_rows(first.report("sizes")) == [(False, 4500), (True, 1500)]
    assert collect_sorted_rows(store.models.entries(), "model_version", "accuracy") == [
        (1, 0.3),
        (2, 0.2),
    ]
    with pytest.raises(NotFoundError, match="no model 'm', version 3"):
        store.models.load("m", 3)
