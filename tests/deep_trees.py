"""Training data that produces deep trees, and helpers to measure tree depth and Spark job counts."""

import uuid

from pergola.models.ensembles import TreeEnsemble
from pergola.models.training import TrainingSet


def make_noisy_training_set(spark):
    feature_exprs = [
        f"pmod(hash(id, {i}), {cardinality}) AS f{i}"
        for i, cardinality in enumerate((2, 4, 9, 300))
    ]
    df = spark.range(3000).selectExpr("pmod(hash(id), 3) AS label", *feature_exprs)
    return TrainingSet.from_rows(df, df.columns[1:], "label")


def fit_and_count_jobs(learner, training_set):
    sc = training_set.counts.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        model = TreeEnsemble.fit(training_set, learner)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    trees = model.trees.orderBy("stage").collect()
    return len(sc.statusTracker().getJobIdsForGroup(job_group)), trees


def max_tree_depth(trees):
    def get_depth(tree, node):
        return (
            0
            if tree.feature[node] < 0
            else 1
            + max(get_depth(tree, side[node]) for side in (tree.left, tree.right))
        )

    return max(get_depth(tree, 0) for tree in trees)
