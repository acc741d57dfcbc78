"""Jobs that convert the raw result feed, or its source files, into the model-ready table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from podium.operators import triage
from podium.operators.cleaning import clean_lines, with_raw_fields
from podium.operators.conditions import bad_field_size, extract_race_conditions
from podium.operators.history import model_ready
from podium.operators.sieves import prefilter_by_keys
from podium.operators.validation import (
    any_not_finite,
    check_feature_table,
    check_runner_rows,
)
from podium.schema import BASE_FEATURES, RUNNER_KEY
from podium.session import (
    broadcast_if_small,
    run_concurrently,
    repartition_if_small,
    stage,
)
from podium.sources import result_files
from podium.sources.delivered import read_delivered_files
from podium.sources.tables import (
    Source,
    open_input,
    require_no_overlap,
    write_result,
    write_table,
)

FILE_LINE_ID = ("file_id", "record_number")


@dataclass(frozen=True)
class TriagedFeed:
    """A feed that is cleaned and grouped by runner once, then reused across a job's outputs."""

    feed: DataFrame
    line_id: list[str]
    lines: DataFrame
    runners: DataFrame

    @classmethod
    def of(cls, feed: DataFrame) -> "TriagedFeed":
        """Clean and group a feed, keyed by `source_row` or, for file records, `FILE_LINE_ID`."""
        from_files = "source_row" not in feed.columns and set(FILE_LINE_ID) <= set(
            feed.columns
        )
        line_id = list(FILE_LINE_ID) if from_files else ["source_row"]
        lines = stage(clean_lines(repartition_if_small(feed), line_id))
        return cls(feed, line_id, lines, stage(triage.group_by_runner(lines, line_id)))

    def runs(self) -> DataFrame:
        return triage.filter_accepted_runs(self.runners)

    def judged_lines(self) -> DataFrame:
        """Return all cleaned lines, including duplicates, with validation status in `verdict`."""
        duplicate_keys = broadcast_if_small(triage.duplicated_keys(self.runners))
        return triage.with_validation_status(self.lines, duplicate_keys)

    def quarantine(self, output: str, status_df: DataFrame | None = None) -> DataFrame:
        """Write the deduplicated rejected lines with their `verdict` and `raw` fields."""
        rejected_df = (status_df or self.judged_lines()).filter(
            col("verdict") != triage.ACCEPTED
        )
        reasons = stage(
            rejected_df.select(*self.line_id, *RUNNER_KEY, "verdict").distinct()
        )
        candidates = prefilter_by_keys(self.feed, reasons, self.line_id)
        raw_df = with_raw_fields(candidates).select(*self.line_id, "raw")
        lines = (
            raw_df.join(broadcast_if_small(reasons), self.line_id)
            .groupBy(struct(*reasons.columns).alias("reason"))
            .agg(any_value("raw").alias("raw"))
        )
        return write_table(lines.select("reason.*", "raw"), f"{output}/quarantine")


def summarize_conversion(model_ready_df: DataFrame, input_count: int) -> DataFrame:
    """Summarize row counts, date range, horse and jockey counts and feature nulls in one row."""
    per_pair = model_ready_df.groupBy("horse_id", "jockey_id").agg(
        count("*").alias("rows"),
        F.min("race_date").alias("first"),
        F.max("race_date").alias("last"),
        *[count(name).alias(name) for name in BASE_FEATURES.names],
    )
    valid_count = zeroifnull(F.sum("rows"))
    return per_pair.agg(
        lit(input_count).cast("bigint").alias("input_rows"),
        valid_count.alias("valid_rows"),
        (input_count - valid_count).alias("excluded_rows"),
        F.min("first").alias("race_date_min"),
        F.max("last").alias("race_date_max"),
        count_distinct("horse_id").alias("horse_count"),
        count_distinct("jockey_id").alias("jockey_count"),
        *[
            (valid_count - zeroifnull(F.sum(name))).alias(f"missing_{name}")
            for name in BASE_FEATURES.names
        ],
    )


def triage_feed(spark: SparkSession, feed: Source, output: str) -> DataFrame:
    """Validate every feed line and quarantine rejected lines with their rejection reason.

    Writes `quarantine`.
    """
    triaged = TriagedFeed.of(open_input(spark, feed, output))
    accepted_df = triaged.runs().select("source_row", *RUNNER_KEY, lit(triage.ACCEPTED))
    return triaged.quarantine(output).drop("raw").union(accepted_df)


def convert_feed(spark: SparkSession, feed: Source, output: str) -> DataFrame:
    """Build the model-ready table from the raw feed, with point-in-time history features.

    Writes `model_ready` and `quarantine`.
    """
    triaged = TriagedFeed.of(open_input(spark, feed, output))
    check = partial(check_feature_table, features=BASE_FEATURES)
    write_features = partial(
        write_table, check=check, about_rows=triaged.runners.count()
    )
    model_ready_df, _ = run_concurrently(
        spark,
        [
            lambda: write_features(
                model_ready(triaged.runs()), f"{output}/model_ready"
            ),
            lambda: triaged.quarantine(output),
        ],
    )
    return model_ready_df


def extract_conditions(spark: SparkSession, feed: Source, output: str) -> DataFrame:
    """Extract the four pre-race conditions from the raw feed.

    `feed` may also be the `records` table read from result files.
    Writes `race_conditions` and `quarantine`, which includes lines with an invalid field size.
    """
    triaged = TriagedFeed.of(open_input(spark, feed, output))
    is_invalid_size = (col("verdict") == triage.ACCEPTED) & bad_field_size()
    status = when(is_invalid_size, "bad_field_size").otherwise(col("verdict"))
    status_df = triaged.judged_lines().withColumn("verdict", status)
    conditions = extract_race_conditions(triaged.runs())

    def check_output(written_df: DataFrame) -> None:
        not_finite = any_not_finite(["field_size", "relative_horse_number"])
        faults = {"a number that is not finite": not_finite}
        check_runner_rows(written_df, "the race conditions", faults, allow_empty=True)

    written_df, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                conditions, f"{output}/race_conditions", check=check_output
            ),
            lambda: triaged.quarantine(output, status_df),
        ],
    )
    return written_df


def read_result_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Parse headerless CP932 result files into the 52 named string fields without data loss.

    Writes `manifest`, with each file's SHA-256 and status, `refused_files` and `records`.
    """
    return _write_records(spark, files, output)[1]


def convert_result_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Convert result files to the model-ready CSV, computing history across all files.

    Writes `model_ready` and `summary` as CSV, `quarantine`, and the `read_result_files` outputs.
    The CSV is not published if an input file changes during the run.
    """
    manifest, records = _write_records(spark, files, output)
    triaged = TriagedFeed.of(records)
    model_ready_df, _ = run_concurrently(
        spark,
        [
            lambda: stage(model_ready(triaged.runs())),
            lambda: triaged.quarantine(output),
        ],
    )

    def check_output(written_df: DataFrame) -> None:
        check_feature_table(written_df, BASE_FEATURES)
        result_files.require_unchanged(read_delivered_files(spark, files), manifest)

    sorted_df = model_ready_df.orderBy(
        "race_date", "race_id", asc_nulls_last("gate_number"), "horse_id"
    )
    written_df = write_table(sorted_df, f"{output}/model_ready", "csv", check_output)
    write_result(
        summarize_conversion(model_ready_df, records.count()), f"{output}/summary"
    )
    return written_df


def _write_records(
    spark: SparkSession, files: str, output: str
) -> tuple[DataFrame, DataFrame]:
    require_no_overlap(spark, output, files)
    scanned_files = result_files.scan_files(read_delivered_files(spark, files))
    manifest = write_table(
        result_files.file_manifest(scanned_files), f"{output}/manifest"
    )
    accepted_df = result_files.accepted_records(scanned_files, manifest)
    records, _ = run_concurrently(
        spark,
        [
            lambda: write_table(accepted_df, f"{output}/records"),
            lambda: write_table(
                result_files.rejected_files(manifest), f"{output}/refused_files"
            ),
        ],
    )
    return manifest, records
