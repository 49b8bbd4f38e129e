"""The boosting execution strategy affects the Spark job count but not the fitted trees."""

from pergola.models import boosting
from pergola.models.boosting import GradientBoosting
from pergola.models.ensembles import grow_trees
from tests.deep_trees import max_tree_depth, fit_and_count_jobs, make_noisy_training_set
from tests.support import collect_sorted_rows


def test_job_count_does_not_increase_with_tree_depth(spark):
    training = make_noisy_training_set(spark)
    (shallow_jobs, _), (deep_jobs, trees) = (
        fit_and_count_jobs(GradientBoosting(2, depth, seed=1), training)
        for depth in (2, 30)
    )
    assert max_tree_depth(trees) > 8 and deep_jobs <= shallow_jobs


def test_task_local_growth_matches_distributed_aggregation(spark, monkeypatch):
    training = make_noisy_training_set(spark)
    learner = GradientBoosting(size=2, max_depth=7, seed=1)
    expected = collect_sorted_rows(grow_trees(learner, [training], [7]))
    for rows_per_branch in (1, 500):
        monkeypatch.setattr(boosting, "ROWS_PER_BRANCH", rows_per_branch)
        assert collect_sorted_rows(grow_trees(learner, [training], [7])) == expected
