"""Validate feed lines, accepting them as runs or assigning a rejection reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from podium.operators.cleaning import CLEAN_COLUMNS, clean_lines
from podium.operators.validation import any_null
from podium.schema import RUNNER_KEY

ACCEPTED = "accepted"
DUPLICATE_RUNNER = "duplicate_runner"

_VALUE_COLUMNS = [name for name in CLEAN_COLUMNS if name not in RUNNER_KEY]


def invalid_key_reason() -> Column:
    """Return the reason a cleaned line cannot be attributed to a runner, or null if it can."""
    return (
        when(any_null(["racecourse", "horse_id", "jockey_id"]), "missing_identifier")
        .when(col("race_date").isNull(), "bad_date")
        .when(col("race_id").isNull(), "bad_race_key")
    )


def validation_status(is_duplicate: Column) -> Column:
    """Return the first matching rejection reason for a cleaned line, or 'accepted'."""
    return coalesce(
        invalid_key_reason(),
        when(is_duplicate, DUPLICATE_RUNNER)
        .when(~col("valid_result"), "no_result")
        .when(col("horse_name").isNull(), "missing_name")
        .otherwise(ACCEPTED),
    )


def filter_valid_keys(lines: DataFrame) -> DataFrame:
    return lines.filter(invalid_key_reason().isNull())


def group_by_runner(
    lines: DataFrame, line_id_cols: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Keep the first line per runner and flag runners with multiple line IDs as `duplicated`.

    Exact duplicates share a line ID, so a single aggregation both removes them and detects runners
    that appear on several lines. Map-side aggregation reduces either kind of duplicate to one row
    per runner and task.
    """
    line_id = struct(*line_id_cols)
    return (
        filter_valid_keys(lines)
        .groupBy(*RUNNER_KEY)
        .agg(
            (F.min(line_id) != F.max(line_id)).alias("duplicated"),
            min_by(struct(*line_id_cols, *_VALUE_COLUMNS), line_id).alias("values"),
        )
        .select(*RUNNER_KEY, "values.*", "duplicated")
    )


def filter_accepted_runs(runners: DataFrame) -> DataFrame:
    """Filter `group_by_runner` output to non-duplicated runners with a name and a valid result."""
    return runners.filter(validation_status(col("duplicated")) == ACCEPTED).drop(
        "duplicated", "valid_result"
    )


def extract_accepted_runs(feed: DataFrame) -> DataFrame:
    """Clean and validate a raw feed, returning the accepted runs."""
    return filter_accepted_runs(group_by_runner(clean_lines(feed)))


def duplicated_keys(runners: DataFrame) -> DataFrame:
    return runners.filter("duplicated").select(*RUNNER_KEY)


def with_validation_status(lines: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Add each cleaned line's validation status as `verdict`, given the duplicate runner keys."""
    flagged_df = lines.join(
        duplicate_keys_df.withColumn("duplicated", lit(True)), RUNNER_KEY, "left"
    )
    return flagged_df.select(
        *lines.columns, validation_status(col("duplicated")).alias("verdict")
    )


def describe_duplicates(lines: DataFrame) -> DataFrame:
    """Summarize duplicate runners: line count, first and last line, and whether values conflict."""
    values = struct(*_VALUE_COLUMNS)
    return (
        filter_valid_keys(lines)
        .distinct()
        .groupBy(*RUNNER_KEY)
        .agg(
            count("*").alias("line_count"),
            F.min("source_row").alias("first_source_row"),
            F.max("source_row").alias("last_source_row"),
            (F.min(values) != F.max(values)).alias("values_differ"),
        )
        .filter(col("line_count") > 1)
    )
