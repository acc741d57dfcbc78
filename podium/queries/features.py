"""Queries that load, enrich, audit and profile model-ready rows."""

from pyspark.sql import DataFrame, SparkSession

from podium.operators import conditions, history, profiles, triage
from podium.operators.splits import find_races_spanning_splits
from podium.plans import features, profiling
from podium.queries import card_matches, read_result_feed, table, table_location
from podium.schema import BASE_FEATURES, RUNNER_KEY
from podium.session import run_concurrently, materialize, scratch_location
from podium.sources.feature_files import (
    check_files,
    compare_with_baselines,
    parse_typed_records,
    filter_invalid_records,
    filter_valid_records,
)


def feature_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model-ready file's validation status, missing columns and record count."""
    checks_df = check_files(table(spark, data_dir, "feature_files"))
    return checks_df.select("file_id", "status", "missing_columns", "record_count")


def load_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the model-ready files as typed, labelled rows."""
    files_path = table_location(data_dir, "feature_files")
    return features.load_feature_files(
        spark, files_path, scratch_location(spark, "loaded")
    )


def unusable_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected on load, with the reason and raw text needed to fix them."""
    return filter_invalid_records(
        parse_typed_records(table(spark, data_dir, "feature_files"))
    )


def baseline_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each experiment file contains exactly the same rows as its baseline."""
    files_df = table(spark, data_dir, "feature_files")
    checks_df, valid_df = run_concurrently(
        spark,
        [
            lambda: materialize(
                check_files(files_df).select("file_id", "baseline_file_id", "status")
            ),
            lambda: materialize(filter_valid_records(parse_typed_records(files_df))),
        ],
    )
    return compare_with_baselines(checks_df, valid_df)


def split_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find races in the model-ready files that would leak across a train/test split."""
    valid_df = filter_valid_records(
        parse_typed_records(table(spark, data_dir, "feature_files"))
    )
    return find_races_spanning_splits(
        materialize(valid_df.select("race_id", "race_date"))
    )


def add_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add prior run counts and has-history flags to the model-ready rows."""
    features_path = table_location(data_dir, "runner_features")
    return features.add_history_counts(
        spark, features_path, scratch_location(spark, "history-counts")
    )


def add_distance_band_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the prior top-3 rate in the same distance band to the model-ready rows."""
    features_path = table_location(data_dir, "runner_features")
    return features.add_distance_band_rate(
        spark, features_path, scratch_location(spark, "distance-band")
    )


def add_race_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-ready rows that match exactly one valid race card, with its conditions."""
    features_path = table_location(data_dir, "runner_features")
    cards_path = table_location(data_dir, "race_cards")
    return features.add_race_conditions(
        spark, features_path, cards_path, scratch_location(spark, "final")
    )


def race_condition_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model-ready rows that do not match exactly one valid race card, with the reason."""
    unmatched_df = conditions.select_unmatched_rows(card_matches(spark, data_dir))
    return unmatched_df.select(*RUNNER_KEY, "fault", "card_count")


def history_count_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistencies between the stored history features and recomputed history counts."""
    history_df = history.with_history_counts(table(spark, data_dir, "runner_features"))
    return profiles.audit_stored_history(history_df)


def history_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history counts and flags: range, central tendency, missing values and zeros."""
    history_df = history.with_history_counts(table(spark, data_dir, "runner_features"))
    return profiling.history_count_stats(
        spark, history_df, scratch_location(spark, "profile")
    )


def distance_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics for the exact-distance and distance-band rates."""
    rates_df = history.with_distance_band_rate(
        table(spark, data_dir, "runner_features")
    )
    return profiling.distance_rate_stats(
        spark, rates_df, scratch_location(spark, "profile")
    )


def distance_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runners in each of the ten distance bands."""
    features_path = table_location(data_dir, "runner_features")
    return profiling.distance_band_distribution(
        spark, features_path, scratch_location(spark, "profile")
    )


def race_condition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four race conditions in the feed."""
    feed_df = read_result_feed(spark, data_dir)
    return profiling.race_condition_stats(
        spark, feed_df, scratch_location(spark, "profile")
    )


def race_condition_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's runners per racecourse and per race class."""
    conditions_df = conditions.extract_race_conditions(
        triage.extract_accepted_runs(read_result_feed(spark, data_dir))
    )
    return profiling.race_condition_category_counts(
        spark, conditions_df, scratch_location(spark, "profile")
    )


def missing_feature_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing feature values that preprocessing must impute."""
    return profiles.count_missing_values(table(spark, data_dir, "runner_features"))


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the features and IDs in one scan, using approximate medians and distinct counts."""
    df = table(spark, data_dir, "runner_features")
    string_columns = [*BASE_FEATURES.categorical, *RUNNER_KEY, "jockey_id"]
    return profiles.approximate_profile(df, BASE_FEATURES.numeric, string_columns)
