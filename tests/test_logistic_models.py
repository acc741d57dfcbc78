from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import lit, reverse

from podium.errors import ModelError
from podium.models.saved import Scorer
from podium.plans import chain, training
from podium.queries import build_final_features, models, table
from podium.queries.sql import load_sql
from podium.schema import FINAL_FEATURES, RUNNER_KEY
from podium.sources.tables import read_table, list_versions, write_table
from tests import brute_force
from tests.helpers import connect_duckdb, collect_probabilities


def fetch_pandas_df(connection, query_name):
    relation = connection.sql(load_sql(query_name))
    return pd.DataFrame(relation.fetchall(), columns=list(relation.columns))


@pytest.fixture(scope="module")
def optimum(small_data):
    """Return the 20-feature reference dataset with its optimal coefficients and test scores."""
    data = brute_force.prepare(
        fetch_pandas_df(connect_duckdb(small_data), "add_race_conditions"),
        FINAL_FEATURES,
    )
    return data, *brute_force.fit_logistic(data)


@pytest.fixture(scope="module")
def trained(spark, tiny_data, tmp_path_factory):
    features_df = build_final_features(spark, tiny_data)
    model_path = str(tmp_path_factory.mktemp("model"))
    training.train_final_model(spark, features_df, model_path)
    return features_df, model_path


def test_base_model_scores_match_reference(spark, small_data):
    data = brute_force.prepare(pd.read_parquet(f"{small_data}/runner_features.parquet"))
    scores = collect_probabilities(models.train_and_score_base_model(spark, small_data))
    assert scores == pytest.approx(
        data.by_key(brute_force.fit_logistic(data)[1]), rel=1e-3
    )


def test_final_model_coefficients_match_reference(spark, small_data, optimum):
    data, coefficients, _ = optimum
    terms = models.train_final_model(spark, small_data).collect()
    assert {row.term: row.coefficient for row in terms} == pytest.approx(
        coefficients, abs=1e-3
    )
    assert {row.train_rows for row in terms} == {data.train.sum()}


def test_saved_model_scores_match_reference(spark, small_data, optimum):
    data, _, scores = optimum
    assert collect_probabilities(
        models.score_final_model(spark, small_data)
    ) == pytest.approx(data.by_key(scores), rel=1e-3)


def test_saved_model_is_evaluated_against_baseline(spark, small_data, optimum):
    data, _, scores = optimum
    target = data.y[~data.train]
    model, baseline = sorted(models.evaluate_final_model(spark, small_data).collect())
    assert model.roc_auc == pytest.approx(brute_force.roc_auc(target, scores), abs=1e-4)
    assert model.tp == pytest.approx(target[scores > 0.5].sum(), abs=1)
    assert (baseline.fn, baseline.tp, baseline.fp, baseline.roc_auc) == (
        target.sum(),
        0,
        0,
        None,
    )
    assert model.evaluation_rows == baseline.evaluation_rows == len(target)


def test_saved_model_scores_are_identical_across_sessions(spark, trained, output):
    features_df, model_path = trained
    write_table(features_df, f"{output}/data")
    same_session_df = training.score_final_model(
        spark, features_df, model_path, f"{output}/here"
    )
    new_session_df = training.score_final_model(
        spark.newSession(), f"{output}/data", model_path, f"{output}/there"
    )
    assert collect_probabilities(new_session_df) == collect_probabilities(
        same_session_df
    )
    assert set(FINAL_FEATURES.names) < set(new_session_df.columns)


def test_rejects_missing_unreadable_and_outdated_models(
    spark, trained, tmp_path, output
):
    features_df, model_path = trained
    # Synthetic model file, deliberately corrupted.
    Path(tmp_path, "broken.parquet").write_bytes(b"not a table")
    reordered_df = read_table(spark, model_path).withColumn(
        "feature_columns", reverse("feature_columns")
    )
    write_table(reordered_df, f"{tmp_path}/reordered")
    incomplete_df = features_df.exceptAll(
        features_df.orderBy("race_date", *RUNNER_KEY).limit(1)
    )
    for input_df, location, expected_error in [
        (features_df, f"{tmp_path}/absent", "no readable model"),
        (features_df, f"{tmp_path}/broken.parquet", "no readable model"),
        (features_df, f"{tmp_path}/reordered", "disagrees in feature_columns$"),
        (incomplete_df, model_path, "disagrees in train_rows$"),
    ]:
        with pytest.raises(ModelError, match=expected_error):
            training.score_final_model(spark, input_df, location, output)


def test_scorer_returns_no_rows_without_valid_model(spark, tiny_data, trained, caplog):
    outdated_df = table(spark, tiny_data, "saved_models").withColumn(
        "feature_columns", lit(["age"])
    )
    assert Scorer.load(outdated_df, newest_only=True).score(trained[0]).collect() == []
    assert "refused saved models" in caplog.text


def test_pipeline_resumes_after_interruption_and_matches_reference(
    spark, tiny_data, output, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    feed_path = f"{tiny_data}/race_results.parquet"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "score_final_model", interrupt)
        chain.feed_to_ranked_predictions(spark, feed_path, output)
    monkeypatch.setattr(chain.TriagedFeed, "of", interrupt)

    ranked_df = chain.feed_to_ranked_predictions(spark, feed_path, output)

    stages = [
        "quarantine",
        "model_ready",
        "final_features",
        "model",
        "predictions",
        "ranking",
    ]
    assert [len(list_versions(spark, f"{output}/{stage}")) for stage in stages] == [
        1
    ] * 6
    connection = connect_duckdb(tiny_data)
    features_pdf = fetch_pandas_df(connection, "model_ready").merge(
        fetch_pandas_df(connection, "extract_race_conditions").dropna()
    )
    data = brute_force.prepare(features_pdf, FINAL_FEATURES)
    assert collect_probabilities(ranked_df) == pytest.approx(
        data.by_key(brute_force.fit_logistic(data)[1]), rel=1e-3
    )
    for _, race in ranked_df.toPandas().sort_values("race_rank").groupby("race_id"):
        assert list(race.race_rank) == list(range(1, len(race) + 1))
        assert race.top3_probability.is_monotonic_decreasing
