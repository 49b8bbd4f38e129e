"""Tests for growing random forest trees beyond the levels trained by MLlib."""

import numpy as np

from pergola.models.forest import TOP_DEPTH, RandomForest
from tests.deep_trees import max_tree_depth, fit_and_count_jobs, make_noisy_training_set


def get_node_and_prediction(tree, vector, depth):
    node = 0
    for _ in range(depth):
        if tree["feature"][node] >= 0:
            node = tree[
                (
                    "left"
                    if vector[tree["feature"][node]] <= tree["threshold"][node]
                    else "right"
                )
            ][node]
    return node, tree["target"][node]


def test_deeper_trees_improve_training_accuracy_without_a_job_per_level(spark):
    training = make_noisy_training_set(spark)
    (shallow_jobs, shallow_trees), (deep_jobs, deep_trees) = (
        fit_and_count_jobs(RandomForest(4, depth, seed=1), training)
        for depth in (15, 30)
    )
    assert max_tree_depth(shallow_trees) == 15 and max_tree_depth(deep_trees) > 20
    assert deep_jobs <= shallow_jobs + 2

    rows = training.counts.collect()

    def traverse_trees(trees, depth):
        return np.array(
            [
                get_node_and_prediction(tree, row.vector, depth)
                for tree in trees
                for row in rows
            ]
        ).T

    assert (
        traverse_trees(deep_trees, 15)[1] == traverse_trees(shallow_trees, 15)[1]
    ).all()
    (top_nodes, top_predictions), (leaf_nodes, leaf_predictions) = traverse_trees(
        deep_trees, TOP_DEPTH
    ), traverse_trees(deep_trees, 30)
    labels = np.tile([row.class_no for row in rows], len(deep_trees))
    exceeds_top_depth = leaf_nodes != top_nodes
    assert (leaf_predictions == labels)[exceeds_top_depth].mean() > (
        top_predictions == labels
    )[exceeds_top_depth].mean() + 0.1
