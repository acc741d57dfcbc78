import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from podium.plans.training import fixed_split_design
from podium.queries import models, table
from tests import brute_force
from tests.helpers import collect_probabilities, make_runner, make_runners_df


def get_training_scores(design, classifier, reference_data):
    scores = collect_probabilities(design.score(classifier, training_rows_too=True))
    return np.array([scores[key] for key in reference_data.keys])[reference_data.train]


@pytest.fixture(scope="module")
def inseparable(spark):
    """Return a fixed-split design whose rows have identical features and balanced labels."""
    rows = [
        make_runner(n // 10, horse=str(n), finish_position=n % 2 + 3) for n in range(40)
    ]
    return fixed_split_design(make_runners_df(spark, rows))


@pytest.mark.parametrize(
    "query",
    [
        models.gradient_boosting_scores,
        models.adaboost_scores,
        models.random_forest_scores,
        models.extra_trees_scores,
    ],
)
def test_ensemble_auc_is_comparable_to_logistic_baseline(spark, small_data, query):
    data = brute_force.prepare(pd.read_parquet(f"{small_data}/runner_features.parquet"))
    baseline_auc = brute_force.roc_auc(
        data.y[~data.train], brute_force.fit_logistic(data)[1]
    )
    scores = query(spark, small_data).toPandas()
    assert len(scores) == (~data.train).sum()
    assert (
        brute_force.roc_auc(scores.target, scores.top3_probability)
        > baseline_auc - 0.08
    )


def test_decision_tree_overfits_training_set(spark, small_data):
    scores = models.decision_tree_scores(spark, small_data).toPandas()
    accuracy = (scores.predicted_target == scores.target).groupby(scores.split).mean()
    assert accuracy["train"] > 0.95 > accuracy["test"]
    train_scores = scores[scores.split == "train"]
    assert train_scores.top3_probability.mean() == pytest.approx(
        train_scores.target.mean()
    )
