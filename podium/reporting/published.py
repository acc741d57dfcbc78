"""Published metrics, loaded from saved result files and never recomputed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podium.functions.text import relabel
from podium.operators.metrics import EXPERIMENTAL, METRICS
from podium.sources.tables import read_csv_table, read_csv_text, cast_to_schema

log = logging.getLogger(__name__)

OFFICIAL_EXPERIMENT = "race_conditions"
OFFICIAL_MODEL = "Logistic Regression"
DISPLAY_NAMES = dict(zip(METRICS, ["Accuracy", "Precision", "Recall", "F1", "ROC-AUC"]))

# Maps each published column of a fold file to its data type and display name.
FOLD_TABLE = {
    "model": ("string", "Model"),
    "fold": ("int", "Fold"),
    "train_start_date": ("date", "Train Start"),
    "train_end_date": ("date", "Train End"),
    "validation_start_date": ("date", "Validation Start"),
    "validation_end_date": ("date", "Validation End"),
    "train_rows": ("bigint", "Train Rows"),
    "validation_rows": ("bigint", "Validation Rows"),
    "train_races": ("bigint", "Train Races"),
    "validation_races": ("bigint", "Validation Races"),
    "validation_positive_rate": ("double", "Validation Top3 Rate"),
    **{name: ("double", label) for name, label in DISPLAY_NAMES.items()},
}

_VERSION_KEY = "experiment string, model string, version string"
_FIXED_TEST_SCHEMA = ", ".join([_VERSION_KEY, *[f"{name} double" for name in METRICS]])
_CV_SUMMARY_SCHEMA = (
    f"{_VERSION_KEY}, metric string, mean_value double, std_value double"
)


def published_metrics(
    spark: SparkSession, fixed_test: str, cv_summary: str
) -> DataFrame:
    """Return the experimental models' fixed-test and cross-validation metrics with display names.

    Raises if a file or column is missing. Logs a warning unless there is exactly one official model.
    """
    is_experimental = col("version") == EXPERIMENTAL
    test_metrics = read_csv_table(spark, fixed_test, _FIXED_TEST_SCHEMA).filter(
        is_experimental
    )
    cv_metrics = read_csv_table(spark, cv_summary, _CV_SUMMARY_SCHEMA).filter(
        is_experimental
    )

    is_official = (col("experiment") == OFFICIAL_EXPERIMENT) & (
        col("model") == OFFICIAL_MODEL
    )
    if (official_count := test_metrics.filter(is_official).count()) != 1:
        log.warning(
            "%s has %d rows for the official model instead of one",
            fixed_test,
            official_count,
        )
    return (
        test_metrics.unpivot(["experiment", "model"], METRICS, "metric", "test_value")
        .join(cv_metrics, ["experiment", "model", "metric"], "left")
        .select(
            "experiment",
            "model",
            relabel(col("metric"), DISPLAY_NAMES).alias("metric"),
            "test_value",
            col("mean_value").alias("cv_mean"),
            col("std_value").alias("cv_std"),
            is_official.alias("is_official"),
        )
    )


def read_fold_metrics(spark: SparkSession, cv_folds: str) -> DataFrame:
    """Read the experimental models' fold metrics. Headers may be column names or display names.

    Files without a `version` column are not filtered. A missing `experiment` column is set to null.
    """
    raw_df = read_csv_text(spark, cv_folds)
    label_to_name = {label: name for name, (_, label) in FOLD_TABLE.items()}
    raw_df = raw_df.toDF(
        *[label_to_name.get(header, header.lower()) for header in raw_df.columns]
    )
    if "version" in raw_df.columns:
        raw_df = raw_df.filter(col("version") == EXPERIMENTAL)
    if "experiment" not in raw_df.columns:
        raw_df = raw_df.withColumn("experiment", lit(None))
    columns = [
        "experiment string",
        *[f"{name} {dtype}" for name, (dtype, _) in FOLD_TABLE.items()],
    ]
    return cast_to_schema(raw_df, ", ".join(columns), cv_folds)


def published_fold_metrics(spark: SparkSession, cv_folds: str) -> DataFrame:
    """Return the experimental models' per-fold date ranges, sizes and metrics with display names.

    `cv_folds` is the output of a cross-validation job. Raises if a file or column is missing.
    """
    labels = {
        "experiment": "Experiment",
        **{name: label for name, (_, label) in FOLD_TABLE.items()},
    }
    folds = read_fold_metrics(spark, cv_folds)
    return folds.orderBy("experiment", "model", "fold").withColumnsRenamed(labels)
