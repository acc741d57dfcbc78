"""Classification metrics for any grouping of scored rows, and comparisons across trials.

Scored rows have a `target` of 0 or 1 and a non-null `top3_probability`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from podium.functions.racing import is_predicted_top3, target
from podium.operators.ordering import with_running_totals
from podium.schema import RUNNER_KEY

CONFUSION_COLUMNS = ["tn", "fp", "fn", "tp"]
RATIO_METRICS = ["accuracy", "precision", "recall", "f1"]
METRICS = [*RATIO_METRICS, "roc_auc"]

BASELINE = "Baseline"
EXPERIMENTAL = "Experimental"
TRIAL_KEY = ["experiment", "model", "version", "fold"]

# The approximation represents each class by 1000 quantiles with a rank error of 1/10000, which
# keeps it within 2 * (1/2000 + 1/10000) = 0.0012 of the exact ROC-AUC.
AUC_QUANTILES = 1000
AUC_SKETCH_ACCURACY = 10_000


def clean_trial_scores(trial_scores: DataFrame) -> DataFrame:
    """Convert stored trial scores to scored rows, dropping failed (null) scores and duplicates."""
    scored_df = trial_scores.filter(col("top3_probability").isNotNull())
    return scored_df.select(
        *TRIAL_KEY, *RUNNER_KEY, target().alias("target"), "top3_probability"
    ).distinct()


def compute_confusion_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count, confusion matrix, accuracy, precision, recall and F1 per group.

    A metric with a zero denominator is 0.
    """
    counts_df = scored_df.withColumns(
        {"positives": col("target"), "negatives": 1 - col("target")}
    )
    confusion_df = counts_df.groupBy(*group_cols).agg(*_confusion_counts())
    return _with_ratios(confusion_df).select(
        *group_cols, "evaluation_rows", *CONFUSION_COLUMNS, *RATIO_METRICS
    )


def compute_all_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion metrics, class counts and exact ROC-AUC per group.

    ROC-AUC is null for a group with only one class. Rows are first aggregated by distinct score.
    Each positive is then credited with all lower-scored negatives and half of the tied ones,
    which counts concordant pairs without a cross join.
    """
    score_counts_df = scored_df.groupBy(*group_cols, "top3_probability").agg(
        *_class_counts()
    )
    cumulative_df = with_running_totals(
        score_counts_df,
        group_cols,
        ["top3_probability"],
        {"negatives": col("negatives")},
    )
    return _with_ratios(
        cumulative_df.groupBy(*group_cols).agg(
            *_confusion_counts(),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _concordant_pair_fraction().alias("roc_auc"),
        )
    )


def approximate_roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact class counts and estimate ROC-AUC to within 0.002.

    The input is aggregated once and never sorted. Unlike fixed-width bins, quantiles adapt to
    skewed or tied scores.
    """
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / AUC_QUANTILES}D" for i in range(AUC_QUANTILES)
    )

    def class_quantiles(label: int) -> Column:
        scores = when(col("target") == label, col("top3_probability"))
        return percentile_approx(
            scores, expr(f"array({percentiles_sql})"), AUC_SKETCH_ACCURACY
        )

    sketches_df = scored_df.groupBy(*group_cols).agg(
        struct(*_class_counts()).alias("sizes"),
        array(class_quantiles(0), class_quantiles(1)).alias("by_class"),
    )
    quantiles_df = sketches_df.select(
        *group_cols, "sizes", posexplode("by_class").alias("target", "scores")
    ).withColumn("score", explode("scores"))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        quantiles_df.groupBy(*group_cols, "sizes", "score")
        .agg(*_class_counts())
        .withColumn(
            "negatives_before", zeroifnull(F.sum("negatives").over(preceding_window))
        )
        .groupBy(*group_cols, "sizes")
        .agg(_concordant_pair_fraction().alias("roc_auc"))
        .select(*group_cols, "sizes.*", "roc_auc")
    )


def compute_calibration(
    scored_df: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed top-3 rate per group and bin (`band`).

    Bins have equal width, and a value on a boundary falls into the upper bin. `calibration_error`
    is the group's mean absolute difference between the two, weighted by bin size.
    """
    probability = col("top3_probability")
    group_window = Window.partitionBy(*group_cols)
    bin_index = sum(
        ((probability >= i / num_bins).cast("int") for i in range(1, num_bins)), lit(0)
    )
    weighted_error = F.abs(col("mean_probability") - col("top3_rate")) * col(
        "runner_count"
    )
    calibration_error = F.sum(weighted_error).over(group_window) / F.sum(
        "runner_count"
    ).over(group_window)
    return (
        scored_df.groupBy(*group_cols, bin_index.alias("band"))
        .agg(
            count("*").alias("runner_count"),
            avg(probability).alias("mean_probability"),
            avg("target").alias("top3_rate"),
        )
        .withColumn("calibration_error", calibration_error)
    )


def summarize_folds(fold_metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean, population stddev, min and max across folds for each group and metric."""
    return (
        fold_metrics.unpivot(list(group_cols), METRICS, "metric", "value")
        .groupBy(*group_cols, "metric")
        .agg(
            count("value").alias("fold_count"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def with_metric_differences(
    metrics_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add `{metric}_difference` columns: each version's metric minus its group's baseline."""
    return _with_baseline_differences(
        metrics_df, group_cols, {f"{name}_difference": name for name in METRICS}
    )


def compare_versions_across_folds(
    fold_metrics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compare each version's mean and standard deviation across folds with the baseline's."""
    summary_df = summarize_folds(fold_metrics, [*group_cols, "version"])
    return _with_baseline_differences(
        summary_df.select(*group_cols, "version", "metric", "mean_value", "std_value"),
        [*group_cols, "metric"],
        {"mean_difference": "mean_value", "std_difference": "std_value"},
    )


def _with_baseline_differences(
    metrics_df: DataFrame, group_cols: Sequence[str], difference_cols: Mapping[str, str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    is_baseline = col("version") == BASELINE
    return metrics_df.withColumns(
        {
            output_col: col(metric_col)
            - F.max(when(is_baseline, col(metric_col))).over(group_window)
            for output_col, metric_col in difference_cols.items()
        }
    )


def _class_counts() -> list[Column]:
    positives = count_if(col("target") == 1)
    return [positives.alias("positives"), (count("*") - positives).alias("negatives")]


def _confusion_counts() -> list[Column]:
    pred_top3 = is_predicted_top3()
    cells = [
        ("negatives", ~pred_top3),
        ("negatives", pred_top3),
        ("positives", ~pred_top3),
        ("positives", pred_top3),
    ]
    return [
        zeroifnull(F.sum(when(predicted, col(actual)))).alias(name)
        for name, (actual, predicted) in zip(CONFUSION_COLUMNS, cells)
    ]


def _with_ratios(confusion_df: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    total = tn + fp + fn + tp
    fractions = [
        (tp + tn, total),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]
    ratios = {
        name: zeroifnull(try_divide(*fraction))
        for name, fraction in zip(RATIO_METRICS, fractions)
    }
    return confusion_df.withColumns({"evaluation_rows": total, **ratios})


def _concordant_pair_fraction() -> Column:
    # Use doubles because the pair count overflows a bigint at a few billion rows.
    concordant_pairs = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )
