"""Check that queries with a SQL equivalent return the same rows as that SQL run in DuckDB."""

import os

import pytest

from podium.queries import features, feed, metrics, models, preparation, races, streams
from podium.queries.sql import load_sql
from podium.session import run_concurrently
from tests.helpers import assert_same_rows, connect_duckdb

QUERIES_WITH_MATCHING_SQL_NAMES = [
    feed.clean_results,
    feed.triage_results,
    feed.duplicate_runner_keys,
    feed.horse_recent_form,
    feed.horse_condition_rates,
    feed.jockey_place_rates,
    feed.conversion_summary,
    feed.extract_race_conditions,
    features.add_history_counts,
    features.add_distance_band_rate,
    features.add_race_conditions,
    features.race_condition_faults,
    features.history_count_invariants,
    features.history_count_stats,
    features.distance_rate_stats,
    features.distance_band_distribution,
    features.race_condition_stats,
    features.race_condition_category_counts,
    features.missing_feature_cells,
    preparation.chronological_split,
    preparation.fixed_split_summary,
    preparation.expanding_folds,
    preparation.fit_preparation,
    preparation.fit_preparation_per_fold,
    preparation.prepare_features,
    preparation.unseen_categories,
    models.saved_model_check,
    models.score_with_saved_models,
    models.majority_baseline,
    metrics.classification_metrics,
    metrics.exact_roc_auc,
    metrics.probability_calibration,
    metrics.fold_metric_summary,
    metrics.cv_version_differences,
    metrics.fixed_test_differences,
    races.race_lookup,
    races.race_overviews,
    races.ranked_race_predictions,
    races.miss_lists,
    races.race_miss_counts,
    races.race_leader_profiles,
    races.screen_explanations,
    races.current_explanations,
]
STATEMENT_NAME_BY_QUERY = {
    **{query: query.__name__ for query in QUERIES_WITH_MATCHING_SQL_NAMES},
    feed.convert_results: "model_ready",
    feed.merge_result_deliveries: "latest_deliveries",
    streams.stream_model_ready: "model_ready",
    streams.stream_history_state: "history_state",
    streams.stream_score_runners: "newest_model_scores",
    streams.stream_daily_metrics: "daily_metrics",
}


def test_batch_queries_match_sql_on_edge_case_tables(spark):
    edge_case_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(edge_case_dir):
        pytest.skip("the data folder has no tables with odd rows")
    queries = [
        query
        for query in STATEMENT_NAME_BY_QUERY
        if query.__module__ != streams.__name__
    ]
    tasks = [
        lambda query=query: query(spark, edge_case_dir).collect() for query in queries
    ]
    connection = connect_duckdb(edge_case_dir)
    for query, rows in zip(queries, run_concurrently(spark, tasks)):
        print(query.__name__)
        assert_same_rows(
            rows, connection.sql(load_sql(STATEMENT_NAME_BY_QUERY[query])).fetchall()
        )
