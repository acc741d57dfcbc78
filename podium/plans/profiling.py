"""Jobs that profile the experiment features. Each writes one CSV table named after the job."""

from pyspark.sql import DataFrame, SparkSession

from podium.operators import profiles, triage
from podium.sources.tables import Source, open_input, write_result


def history_count_stats(spark: SparkSession, data: Source, output: str) -> DataFrame:
    """Profile the counts and flags added by `add_history_counts`."""
    stats = profiles.history_count_stats(open_input(spark, data, output))
    return write_result(stats, f"{output}/history_count_stats")


def distance_rate_stats(spark: SparkSession, data: Source, output: str) -> DataFrame:
    """Compare the rate added by `add_distance_band_rate` with the exact-distance rate."""
    stats = profiles.distance_rate_stats(open_input(spark, data, output))
    return write_result(stats, f"{output}/distance_rate_stats")


def distance_band_distribution(
    spark: SparkSession, data: Source, output: str
) -> DataFrame:
    """Count the model-ready rows per distance band."""
    counts = profiles.distance_band_distribution(open_input(spark, data, output))
    return write_result(counts, f"{output}/distance_band_distribution")


def race_condition_stats(spark: SparkSession, feed: Source, output: str) -> DataFrame:
    """Profile the four race conditions in the accepted lines of the raw feed."""
    stats = profiles.race_condition_stats(
        triage.extract_accepted_runs(open_input(spark, feed, output))
    )
    return write_result(stats, f"{output}/race_condition_stats")


def race_condition_category_counts(
    spark: SparkSession, data: Source, output: str
) -> DataFrame:
    """Count the runners per racecourse and per race class. The input must have both columns."""
    counts = profiles.race_condition_category_counts(open_input(spark, data, output))
    return write_result(counts, f"{output}/race_condition_category_counts")
