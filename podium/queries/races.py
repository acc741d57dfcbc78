"""Queries that show, explain and report on scored races."""

from pyspark.sql import DataFrame, SparkSession

from podium.operators import race_views
from podium.plans import publishing
from podium.queries import table, table_location
from podium.reporting import explanations
from podium.session import scratch_location


def race_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table for selecting a scored race by date, course and race."""
    return race_views.race_index(_load_predictions(spark, data_dir))


def race_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scored race, including the result of its top-ranked runner."""
    return race_views.race_overviews(_load_predictions(spark, data_dir))


def ranked_race_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runners in each race by predicted top-3 probability."""
    return race_views.rank_runners(_load_predictions(spark, data_dir))


def miss_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runners whose top-3 prediction was a false positive or a false negative."""
    return race_views.list_misclassifications(_load_predictions(spark, data_dir))


def race_miss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false negatives and false positives in each race."""
    return race_views.count_misclassifications(_load_predictions(spark, data_dir))


def race_leader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three top-ranked runners in each race."""
    return race_views.profile_top_runners(_load_predictions(spark, data_dir))


def explanation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each race's explanation prompt for a text generation service, without sending it."""
    return explanations.build_prompts(_load_predictions(spark, data_dir))


def screen_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each generated draft is usable and list any prohibited terms it contains."""
    return explanations.screen_drafts(table(spark, data_dir, "explanation_drafts"))


def current_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's latest draft if usable, or a note to fall back to the local text."""
    drafts_path = table_location(data_dir, "explanation_drafts")
    store_path = scratch_location(spark, "texts")
    return publishing.merge_drafts(
        spark, _load_predictions(spark, data_dir), drafts_path, store_path
    )


def local_race_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each race's five-section explanation and misclassification review from templates."""
    return explanations.build_local_explanations(_load_predictions(spark, data_dir))


def race_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a Markdown analysis report for each scored race."""
    drafts_path = table_location(data_dir, "explanation_drafts")
    store_path = scratch_location(spark, "texts")
    return publishing.write_reports(
        spark, _load_predictions(spark, data_dir), store_path, drafts=drafts_path
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "race_predictions")
