"""Jobs that load model-ready files and build feature tables for the experiments."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, signum

from podium.operators import conditions, history, validation
from podium.operators.profiles import audit_stored_history
from podium.schema import (
    DISTANCE_BAND_FEATURES,
    FINAL_FEATURES,
    HISTORY_COUNT_FEATURES,
    HISTORY_COUNTS,
    HISTORY_FLAGS,
    MODEL_READY_COLUMNS,
    RACE_CONDITIONS,
    FeatureSet,
    get_feature_set,
)
from podium.session import run_concurrently, stage
from podium.sources import feature_files
from podium.sources.delivered import read_delivered_files
from podium.sources.tables import (
    Source,
    open_input,
    require_no_overlap,
    write_result,
    write_table,
)

log = logging.getLogger(__name__)


def load_feature_files(
    spark: SparkSession, files: str, output: str, *, feature_set: str = "base"
) -> DataFrame:
    """Load model-ready training CSVs: map columns by header, enforce types, recompute the label.

    Writes `rows`, `refused_files` and `quarantine`.
    """
    require_no_overlap(spark, output, files)
    features = get_feature_set(feature_set)
    input_files = read_delivered_files(spark, files)
    rejected_df = feature_files.check_files(input_files, features).filter(
        col("status") != "ok"
    )
    records, _ = run_concurrently(
        spark,
        [
            lambda: stage(feature_files.parse_typed_records(input_files, features)),
            lambda: write_table(
                rejected_df.drop("content", "records"), f"{output}/refused_files"
            ),
        ],
    )
    write_table(feature_files.filter_invalid_records(records), f"{output}/quarantine")
    check = partial(validation.check_training_input, features=features)
    return write_table(
        feature_files.filter_valid_records(records), f"{output}/rows", check=check
    )


def add_history_counts(spark: SparkSession, data: Source, output: str) -> DataFrame:
    """Add counts of prior runs per horse, distance, surface and jockey, and has-history flags.

    Writes `rows`, `quarantine` and `history_audit`, which counts mismatches with stored features.
    """
    baseline = _load_baseline(spark, data, output)
    faults = {
        f"{flag} contradicting {count}": ~col(flag).eqNullSafe(signum(count))
        for flag, count in zip(HISTORY_FLAGS, HISTORY_COUNTS)
    }
    enriched = history.with_history_counts(baseline)
    rejected = history.find_rows_without_slot(baseline)
    written_df = _validate_and_write(
        baseline, enriched, rejected, HISTORY_COUNT_FEATURES, faults, output
    )
    for audit in write_result(
        audit_stored_history(written_df), f"{output}/history_audit"
    ).collect():
        if not audit.passed:
            log.warning("%s in %d rows", audit.check_name, audit.mismatch_count)
    return written_df


def add_distance_band_rate(spark: SparkSession, data: Source, output: str) -> DataFrame:
    """Add each horse's top-3 rate over prior runs in the same distance band.

    Writes `rows` and `quarantine`.
    """
    baseline = _load_baseline(spark, data, output)
    faults = {"a rate outside 0 to 1": ~col("distance_band_top3_rate").between(0, 1)}
    enriched = history.with_distance_band_rate(baseline)
    rejected = history.find_rows_without_slot(baseline)
    return _validate_and_write(
        baseline, enriched, rejected, DISTANCE_BAND_FEATURES, faults, output
    )


def add_race_conditions(
    spark: SparkSession,
    data: Source,
    cards: Source,
    output: str,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the 20-feature table by joining race card conditions one-to-one to model-ready rows.

    `cards` may also be the `race_conditions` table written by `extract_conditions`.
    Writes `rows` and `quarantine`.
    """
    baseline = _load_baseline(spark, data, output)
    joined = stage(conditions.join_cards(baseline, open_input(spark, cards, output)))
    faults = {"a missing race condition": validation.any_null(RACE_CONDITIONS)}
    enriched = conditions.select_matched_rows(joined)
    rejected = conditions.select_unmatched_rows(joined)
    return _validate_and_write(
        baseline, enriched, rejected, FINAL_FEATURES, faults, output, file_format
    )


def _load_baseline(spark: SparkSession, data: Source, output: str) -> DataFrame:
    baseline = open_input(spark, data, output)
    validation.require_columns(baseline, MODEL_READY_COLUMNS, "the model-ready table")
    validation.require_rows(baseline, "the model-ready table")
    return baseline


def _validate_and_write(
    baseline: DataFrame,
    enriched: DataFrame,
    rejected: DataFrame,
    features: FeatureSet,
    faults: Mapping[str, Column],
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the enriched rows only if they and the quarantine reconcile with the baseline."""
    quarantine_df = write_table(rejected, f"{output}/quarantine")

    def check_output(written_df: DataFrame) -> None:
        run_concurrently(
            written_df.sparkSession,
            [
                lambda: validation.check_feature_table(written_df, features, faults),
                lambda: validation.check_baseline_preserved(
                    baseline, [written_df, quarantine_df]
                ),
            ],
        )

    return write_table(
        enriched,
        f"{output}/rows",
        file_format,
        check_output,
        about_rows=baseline.count(),
    )
