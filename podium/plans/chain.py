"""End-to-end pipelines from raw results to ranked predictions, resumable at each saved stage."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from podium.operators.conditions import extract_race_conditions
from podium.operators.history import model_ready
from podium.operators.race_views import with_race_rank
from podium.operators.splits import TRAIN_RATIO
from podium.operators.validation import check_feature_table
from podium.plans.conversion import (
    TriagedFeed,
    convert_result_files,
    extract_conditions,
)
from podium.plans.features import add_race_conditions
from podium.plans.training import score_final_model, train_final_model
from podium.schema import (
    BASE_FEATURES,
    FINAL_FEATURES,
    IDENTITY_COLUMNS,
    RACE_CONDITIONS,
    RUNNER_KEY,
    FeatureSet,
)
from podium.sources.tables import (
    Source,
    latest_version,
    open_input,
    read_table,
    write_table,
)

_OUTCOME_COLUMNS = [
    "finish_position",
    "target",
    "top3_probability",
    "predicted_target",
    "race_rank",
]


def feed_to_ranked_predictions(
    spark: SparkSession, feed: Source, output: str, *, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Convert the feed, add race conditions, train the final model, score and rank.

    Writes `quarantine`, `model_ready`, `final_features`, `model`, `predictions` and `ranking`.
    Rerunning with the same `output` skips completed stages, so use a new `output` if the feed
    has changed.
    """
    raw_df = open_input(spark, feed, output)
    get_triaged = cache(lambda: TriagedFeed.of(raw_df))

    def write_features(rows: DataFrame, features: FeatureSet, location: str) -> None:
        check = partial(check_feature_table, features=features)
        count = get_triaged().runners.count()
        write_table(
            rows.select(*features.table_columns),
            location,
            check=check,
            about_rows=count,
        )

    def build_model_ready(location: str) -> None:
        write_features(model_ready(get_triaged().runs()), BASE_FEATURES, location)

    def add_conditions(location: str) -> None:
        conditions_df = extract_race_conditions(get_triaged().runs()).dropna()
        write_features(
            base_df.join(conditions_df, RUNNER_KEY), FINAL_FEATURES, location
        )

    _read_or_build(
        spark, f"{output}/quarantine", lambda _: get_triaged().quarantine(output)
    )
    base_df = _read_or_build(spark, f"{output}/model_ready", build_model_ready)
    features_df = _read_or_build(spark, f"{output}/final_features", add_conditions)
    return _train_and_rank(features_df, output, train_ratio, IDENTITY_COLUMNS)


def result_files_to_ranked_predictions(
    spark: SparkSession, files: str, output: str, *, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Convert CP932 result files to the model-ready CSV, train the final model, score and rank.

    Each stage is a standalone job that reads the previous stage's output. Writes the CSV
    `conversion/model_ready`, `conditions/race_conditions`, the 20-feature CSV
    `final_features/rows`, `model`, `predictions` and `ranking`. The first three each have a sibling
    `quarantine` table. Rerunning with the same `output` skips completed stages.
    """
    conversion_dir = f"{output}/conversion"
    conditions_dir = f"{output}/conditions"
    features_dir = f"{output}/final_features"

    def build_conditions(_: str) -> None:
        extract_conditions(spark, f"{conversion_dir}/records", conditions_dir)

    def add_conditions(_: str) -> None:
        add_race_conditions(
            spark, base_df, conditions_df, features_dir, file_format="csv"
        )

    base_df = _read_or_build(
        spark,
        f"{conversion_dir}/model_ready",
        lambda _: convert_result_files(spark, files, conversion_dir),
    )
    conditions_df = _read_or_build(
        spark, f"{conditions_dir}/race_conditions", build_conditions
    )
    features_df = _read_or_build(spark, f"{features_dir}/rows", add_conditions)
    display_columns = [*IDENTITY_COLUMNS, "gate_number", *RACE_CONDITIONS]
    return _train_and_rank(features_df, output, train_ratio, display_columns)


def _read_or_build(
    spark: SparkSession, location: str, build: Callable[[str], object]
) -> DataFrame:
    """Read the table at `location`, building it first if no committed version exists."""
    if not latest_version(spark, location):
        build(location)
    return read_table(spark, location)


def _train_and_rank(
    rows: DataFrame, output: str, train_ratio: float, display_columns: list[str]
) -> DataFrame:
    spark = rows.sparkSession
    model_path = f"{output}/model"

    def score(_: str) -> None:
        score_final_model(spark, rows, model_path, output, train_ratio=train_ratio)

    def rank(location: str) -> None:
        ranked_df = with_race_rank(predictions).select(
            *display_columns, *_OUTCOME_COLUMNS
        )
        write_table(ranked_df, location, about_rows=predictions.count())

    _read_or_build(
        spark,
        model_path,
        partial(train_final_model, spark, rows, train_ratio=train_ratio),
    )
    predictions = _read_or_build(spark, f"{output}/predictions", score)
    return _read_or_build(spark, f"{output}/ranking", rank)
