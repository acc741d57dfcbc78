"""Queries on the raw result feed and its delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval

from podium.operators import history, triage
from podium.operators.cleaning import clean_lines
from podium.plans import conversion, incremental
from podium.queries import read_result_feed, table, table_location
from podium.schema import CONDITION_RATES, FORM_FEATURES, RUNNER_KEY
from podium.session import scratch_location, stage
from podium.sources.result_files import file_manifest, scan_files

REFRESH_DAYS = 30


def result_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checksum of each delivered result file and whether it is readable."""
    return file_manifest(scan_files(table(spark, data_dir, "result_files")))


def read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable result files into records with 52 string fields."""
    files_path = table_location(data_dir, "result_files")
    return conversion.read_result_files(
        spark, files_path, scratch_location(spark, "records")
    )


def convert_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the delivered result files to a model-ready CSV and read it back."""
    files_path = table_location(data_dir, "result_files")
    return conversion.convert_result_files(
        spark, files_path, scratch_location(spark, "conversion")
    )


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated feed rows with their race date and key."""
    return clean_lines(read_result_feed(spark, data_dir)).distinct()


def triage_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feed row as accepted or with its rejection reason."""
    feed_path = table_location(data_dir, "race_results")
    return conversion.triage_feed(spark, feed_path, scratch_location(spark, "triage"))


def duplicate_runner_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runner keys that appear in more than one feed row."""
    return triage.describe_duplicates(clean_lines(read_result_feed(spark, data_dir)))


def horse_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horse's pre-race weight change, rest period, and recent starts and finishes."""
    return history.with_horse_history(_load_accepted_runs(spark, data_dir)).select(
        *RUNNER_KEY, *FORM_FEATURES
    )


def horse_condition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horse's prior top-3 rate at the same distance and on the same surface."""
    return history.with_horse_history(_load_accepted_runs(spark, data_dir)).select(
        *RUNNER_KEY, *CONDITION_RATES
    )


def jockey_place_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each jockey's ride count and top-3 rate before each ride."""
    runs_df = _load_accepted_runs(spark, data_dir)
    return history.with_jockey_history(runs_df, history.jockey_tallies(runs_df)).select(
        *RUNNER_KEY, "jockey_id", "earlier_rides", "jockey_top3_rate"
    )


def convert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full feed to the model-ready table."""
    feed_path = table_location(data_dir, "race_results")
    return conversion.convert_feed(
        spark, feed_path, scratch_location(spark, "conversion")
    )


def conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the input rows, accepted rows and missing values of a full feed conversion."""
    source_row_count = (
        table(spark, data_dir, "race_results").select("source_row").distinct().count()
    )
    return conversion.summarize_conversion(
        history.model_ready(_load_accepted_runs(spark, data_dir)), source_row_count
    )


def extract_race_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four pre-race conditions for each accepted runner."""
    feed_path = table_location(data_dir, "race_results")
    return conversion.extract_conditions(
        spark, feed_path, scratch_location(spark, "conditions")
    )


def merge_result_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the older deliveries, then the last 30 days, and return the latest row per runner."""
    store_path = scratch_location(spark, "deliveries")
    older_df, recent_df = _split_older_and_recent(
        table(spark, data_dir, "race_results")
    )
    incremental.merge_deliveries(spark, older_df, store_path)
    return incremental.merge_deliveries(spark, recent_df, store_path).select(
        *RUNNER_KEY,
        "source_row",
        "race_date",
        "jockey_id",
        "horse_weight",
        "finish_position",
        "valid_result",
    )


def refresh_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-ready table's changes from an incremental load of the last 30 days."""
    store_path = scratch_location(spark, "refresh")
    older_df, recent_df = _split_older_and_recent(
        table(spark, data_dir, "race_results")
    )
    incremental.refresh_model_ready(spark, older_df, store_path)
    return incremental.refresh_model_ready(spark, recent_df, store_path)


def _load_accepted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(triage.extract_accepted_runs(read_result_feed(spark, data_dir)))


def _split_older_and_recent(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Collect the cutoff as a string to avoid time zone conversion on the driver.
    cutoff = F.max("received_at") - make_dt_interval(lit(REFRESH_DAYS))
    cutoff_str = feed_df.agg(cutoff.cast("string")).first()[0]
    is_older = col("received_at") <= lit(cutoff_str).cast(
        feed_df.schema["received_at"].dataType
    )
    return feed_df.filter(is_older), feed_df.filter(~is_older)
