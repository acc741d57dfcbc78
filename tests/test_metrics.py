import numpy as np
import pytest

from podium.operators import metrics
from podium.queries.metrics import approx_roc_auc
from podium.queries.sql import load_sql
from podium.session import local_table
from tests import brute_force
from tests.helpers import connect_duckdb


def make_scores_df(spark, scores_by_model):
    rows = [
        (name, int(t), float(p))
        for name, pairs in scores_by_model.items()
        for t, p in zip(*pairs)
    ]
    return local_table(spark, rows, "model string, target int, top3_probability double")


@pytest.fixture(scope="module")
def awkward_scores():
    rng = np.random.default_rng(3)
    target = (rng.random(12_000) < 0.3).astype(int)
    signal = brute_force.sigmoid(rng.normal(target, 1))
    return {
        "smooth": (target, signal),
        "tied": (target, (signal * 5).round() / 5),
        "crowded": (target, 0.5 + signal * 1e-9),
        "mostly one score": (
            target,
            np.where(rng.random(len(target)) < 0.6, 0.5, signal),
        ),
        "constant": (target, np.full(len(target), 0.2)),
        "tiny": (
            np.array([1, 0, 1, 0, 0, 1, 0]),
            np.array([0.3, 0.3, 0.9, 0.1, 0.6, 0.2, 0.9]),
        ),
    }


def test_roc_auc_matches_pairwise_reference(spark, awkward_scores, many_ranges):
    actual = metrics.compute_all_metrics(
        make_scores_df(spark, awkward_scores), ["model"]
    ).collect()
    expected = {
        name: brute_force.roc_auc(*pairs) for name, pairs in awkward_scores.items()
    }
    assert {row.model: row.roc_auc for row in actual} == pytest.approx(
        expected, abs=1e-12
    )


def test_approximate_roc_auc_is_within_error_bound(spark, awkward_scores):
    estimates_df = metrics.approximate_roc_auc(
        make_scores_df(spark, awkward_scores).repartition(7), ["model"]
    )
    expected = {
        name: brute_force.roc_auc(*pairs) for name, pairs in awkward_scores.items()
    }
    estimates = {row.model: row.roc_auc for row in estimates_df.collect()}
    assert estimates == pytest.approx(expected, abs=0.002)


def test_approximate_roc_auc_is_within_error_bound_for_all_stored_trials(
    spark, small_data
):
    connection = connect_duckdb(small_data)
    exact = {
        row[:-1]: row[-1]
        for row in connection.sql(load_sql("exact_roc_auc")).fetchall()
    }
    estimated = {
        row[:-1]: row[-1] for row in approx_roc_auc(spark, small_data).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.002)


def test_single_class_gives_zero_ratios_and_null_roc_auc(spark):
    scores_df = make_scores_df(spark, {"losers": ([0, 0], [0.5, 0.1])})
    row = metrics.compute_all_metrics(scores_df, ["model"]).first()
    assert [row[name] for name in metrics.CONFUSION_COLUMNS] == [2, 0, 0, 0]
    assert [row[name] for name in metrics.METRICS] == [1, 0, 0, 0, None]
    assert metrics.approximate_roc_auc(scores_df, ["model"]).collect() == [
        ("losers", 0, 2, None)
    ]


def test_versions_are_compared_only_with_baseline_of_same_model(spark):
    rows = [
        ("a", "Baseline", 0.5, None),
        ("a", "Baseline", 1.0, None),
        ("a", "Experimental", 0.25, 0.5),
        ("b", "Experimental", 0.5, 0.5),
    ]
    folds_df = local_table(
        spark, rows, "model string, version string, f1 double, roc_auc double"
    )
    folds_df = folds_df.selectExpr(
        "*", "f1 AS accuracy", "f1 AS precision", "f1 AS recall"
    )
    comparisons = {
        r[:3]: r[3:]
        for r in metrics.compare_versions_across_folds(folds_df, ["model"]).collect()
    }
    assert comparisons["a", "Baseline", "f1"] == (0.75, 0.25, 0, 0)
    assert comparisons["a", "Experimental", "f1"] == (0.25, 0, -0.5, -0.25)
    assert comparisons["a", "Experimental", "roc_auc"] == (0.5, 0, None, None)
    assert comparisons["b", "Experimental", "f1"] == (0.5, 0, None, None)
