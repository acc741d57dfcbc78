"""Queries that compute metrics on the held-out scores saved from earlier experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podium.operators import metrics
from podium.operators.metrics import METRICS, TRIAL_KEY
from podium.operators.splits import FIXED_SPLIT
from podium.queries import table

_MODEL_KEY = ["experiment", "model"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each trial."""
    return metrics.compute_confusion_metrics(
        _load_trial_scores(spark, data_dir), TRIAL_KEY
    )


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each trial, accounting for tied scores."""
    metrics_df = metrics.compute_all_metrics(
        _load_trial_scores(spark, data_dir), TRIAL_KEY
    )
    return metrics_df.select(*TRIAL_KEY, "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC-AUC of each trial to within 0.002."""
    return metrics.approximate_roc_auc(_load_trial_scores(spark, data_dir), TRIAL_KEY)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trial's predicted probabilities with the observed top-3 rate in ten bins."""
    return metrics.compute_calibration(_load_trial_scores(spark, data_dir), TRIAL_KEY)


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of the fold metrics per model version."""
    return metrics.summarize_folds(
        _fold_metrics(spark, data_dir), [*_MODEL_KEY, "version"]
    )


def cv_version_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and spread of the cross-validation metrics between versions."""
    return metrics.compare_versions_across_folds(
        _fold_metrics(spark, data_dir), _MODEL_KEY
    )


def fixed_test_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's fixed-split test metrics and their change from the baseline."""
    scores_df = _load_trial_scores(spark, data_dir).filter(col("fold") == FIXED_SPLIT)
    metrics_df = metrics.compute_all_metrics(
        scores_df, [*_MODEL_KEY, "version"]
    ).select(
        *_MODEL_KEY, "version", col("evaluation_rows").alias("test_rows"), *METRICS
    )
    return metrics.with_metric_differences(metrics_df, _MODEL_KEY)


def _load_trial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.clean_trial_scores(table(spark, data_dir, "trial_scores"))


def _fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_all_metrics(
        _load_trial_scores(spark, data_dir).filter(col("fold") > FIXED_SPLIT), TRIAL_KEY
    )
