"""Queries that backfill each stream from its archived table and return the stream's output."""

from pyspark.sql import DataFrame, SparkSession

from podium.queries import table_location
from podium.schema import IDENTITY_COLUMNS
from podium.session import scratch_location
from podium.streaming import jobs
from podium.streaming.landing import replay_table


def stream_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result files and return the cleaned records of each distinct readable file."""
    landing_dir, files_per_batch = replay_table(
        spark, table_location(data_dir, "result_files")
    )
    records_df = jobs.stream_result_files(
        spark,
        landing_dir,
        _new_store_location(spark),
        packed=True,
        files_per_batch=files_per_batch,
    )
    return records_df.select(
        "sha256", "record_number", *IDENTITY_COLUMNS, "finish_position", "valid_result"
    )


def stream_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model-ready table incrementally in micro-batches."""
    landing_dir, files_per_batch = replay_table(
        spark, table_location(data_dir, "race_results")
    )
    return jobs.stream_model_ready(
        spark, landing_dir, _new_store_location(spark), files_per_batch=files_per_batch
    )


def stream_history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the race results and return the current history state of each horse and jockey."""
    landing_dir, files_per_batch = replay_table(
        spark, table_location(data_dir, "race_results")
    )
    return jobs.stream_history_state(
        spark, landing_dir, _new_store_location(spark), files_per_batch=files_per_batch
    )


def stream_score_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of runners with the latest saved 20-feature model."""
    landing_dir, files_per_batch = replay_table(
        spark, table_location(data_dir, "runner_features")
    )
    cards_path = table_location(data_dir, "race_cards")
    models_path = table_location(data_dir, "saved_models")
    return jobs.stream_scores(
        spark,
        landing_dir,
        cards_path,
        models_path,
        _new_store_location(spark),
        files_per_batch=files_per_batch,
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the predictions and return the confusion counts and metrics for each race day."""
    landing_dir, files_per_batch = replay_table(
        spark, table_location(data_dir, "race_predictions")
    )
    return jobs.stream_daily_metrics(
        spark, landing_dir, _new_store_location(spark), files_per_batch=files_per_batch
    )


def _new_store_location(spark: SparkSession) -> str:
    return scratch_location(spark, "stream")
