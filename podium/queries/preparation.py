"""Queries on the time-based splits and the preprocessing fitted on their training rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podium.models import preparation
from podium.models.preparation import (
    STATISTICS_COLUMNS,
    Preparation,
    compute_feature_statistics,
    rank_training_values,
)
from podium.operators import splits
from podium.plans.training import validate_and_split
from podium.queries import build_final_features, table
from podium.schema import BASE_FEATURES, FINAL_FEATURES, RUNNER_KEY
from podium.session import run_concurrently


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label and split: train for the earliest 75% of race days, else test."""
    df = table(spark, data_dir, "runner_features")
    (split,) = splits.build_validated_fixed_split(df).folds
    return splits.with_split(df, split).select(
        *RUNNER_KEY, "race_date", "target", "split"
    )


def fixed_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fixed split and report whether it is chronological with no race overlap."""
    df = table(spark, data_dir, "runner_features")
    split = splits.fixed_split(splits.race_days(df))
    return splits.summarize_fixed_split(splits.describe_folds(df, [split]))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe five expanding-window folds over all dates and five over the training period."""
    df = table(spark, data_dir, "runner_features")

    def describe_scope(scope: str, train_ratio: float | None) -> DataFrame:
        folds = splits.build_validated_expanding_folds(df, train_ratio=train_ratio)
        return folds.table.select(lit(scope).alias("scope"), *splits.FOLD_COLUMNS)

    tasks = [
        lambda: describe_scope("all_dates", None),
        lambda: describe_scope("training_period", splits.TRAIN_RATIO),
    ]
    return DataFrame.union(*run_concurrently(spark, tasks))


def fit_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation and scaling statistics and category counts for the 20 final features."""
    df = build_final_features(spark, data_dir)
    ranked_values_df = rank_training_values(
        df, FINAL_FEATURES, [splits.fixed_split(splits.race_days(df))]
    )
    return compute_feature_statistics(ranked_values_df, FINAL_FEATURES).select(
        *STATISTICS_COLUMNS
    )


def fit_preparation_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preprocessing statistics for the 16 base features in each training-period fold."""
    df = table(spark, data_dir, "runner_features")
    race_days = splits.race_days(df)
    folds = splits.expanding_folds(
        splits.training_days(race_days, splits.fixed_split(race_days))
    )
    ranked_values_df = rank_training_values(df, BASE_FEATURES, folds)
    return compute_feature_statistics(ranked_values_df, BASE_FEATURES).select(
        "fold", *STATISTICS_COLUMNS
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, standardise and index the 20 final features of all rows using training statistics."""
    df = build_final_features(spark, data_dir)
    folds = validate_and_split(df, FINAL_FEATURES, splits.TRAIN_RATIO).folds
    prepared_df = Preparation.fit(df, FINAL_FEATURES, folds).apply(df)
    index_columns = map(preparation.index_column, FINAL_FEATURES.categorical)
    split_column = splits.split_label(col("is_train")).alias("split")
    return prepared_df.select(
        *RUNNER_KEY, split_column, "target", *FINAL_FEATURES.numeric, *index_columns
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test set categories unseen in training, which the official model cannot use."""
    df = build_final_features(spark, data_dir)
    return preparation.find_unseen_categories(
        df, FINAL_FEATURES, splits.fixed_split(splits.race_days(df))
    )
