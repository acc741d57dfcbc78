"""Summary data for report templates: overall model statistics and per-race summaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    expr,
    floor,
    format_string,
    lit,
    nullif,
    replace,
    translate,
    when,
)

from podium.functions.display import (
    UNKNOWN,
    fill_template,
    format_percent,
    format_integer,
)
from podium.functions.racing import DECISION_THRESHOLD, predicted_target, target
from podium.operators import race_views
from podium.operators.metrics import METRICS, compute_all_metrics
from podium.operators.race_views import (
    HIGH_BUT_MISSED,
    LOW_BUT_PLACED,
    collect_in_rank_order,
)
from podium.reporting import templates
from podium.schema import FINAL_FEATURES
from podium.session import run_concurrently

# Lines are sorted and concatenated in pages of this size, so a race's final task only merges text.
PAGE_LINES = 10_000

# Maximum number of runners listed in an explanation; the prediction table includes all runners.
MAX_LISTED_RUNNERS = 8

SummaryStats = dict[str, str | float | None]


def compute_overall_stats(
    predictions: DataFrame, source: DataFrame | None = None
) -> SummaryStats:
    """Return row counts, missing value count, metrics and feature names formatted for templates.

    If `source` (the table that was scored) is given, `source_rows` and `missing_cells` are
    computed from it instead of from the predictions.
    """
    null_count = expr(
        " + ".join(f"int({name} IS NULL)" for name in FINAL_FEATURES.names)
    )
    labelled_df = predictions.withColumns({"missing": null_count, "target": target()})
    runners_df = race_views.distinct_runners(labelled_df, "missing", "target")
    null_counts_df = (
        runners_df if source is None else source.select(null_count.alias("missing"))
    )
    metrics_row, (source_rows, missing_cells) = run_concurrently(
        predictions.sparkSession,
        [
            lambda: compute_all_metrics(runners_df, []).first(),
            null_counts_df.agg(count("*"), F.sum("missing")).first,
        ],
    )
    return {
        **{
            name: UNKNOWN if metrics_row[name] is None else f"{metrics_row[name]:.3f}"
            for name in METRICS
        },
        "exact_roc_auc": metrics_row.roc_auc,
        "source_rows": source_rows,
        "evaluation_rows": metrics_row.evaluation_rows,
        "missing_cells": missing_cells or 0,
        "feature_names": "、".join(FINAL_FEATURES.names),
    }


def build_race_summaries(
    predictions: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return one row per race with counts, Markdown runner listings and a top-runner profile.

    In the misclassification lists, a probability at or above `threshold` is a positive prediction.
    """
    ranked_df = race_views.with_race_rank(
        race_views.distinct_runners(predictions, "race_date", "horse_name")
    )
    template_fields = {
        "gate": format_integer(col("gate_number")),
        "name": replace(translate("horse_name", "\n", " "), lit("|"), lit("\\|")),
        "percent": format_percent(col("top3_probability")),
        "predicted": predicted_target(),
        "actual": target(),
    }
    list_line = fill_template(templates.LIST_LINE, **template_fields)
    error_types = [HIGH_BUT_MISSED, LOW_BUT_PLACED]
    lines = {
        "prediction_table": fill_template(templates.TABLE_LINE, **template_fields),
        "runner_list": when(col("race_rank") <= MAX_LISTED_RUNNERS, list_line),
        **{
            error_type: when(race_views.miss_kind(threshold) == error_type, list_line)
            for error_type in error_types
        },
    }
    formatted_means = [
        when(col(f"mean_{name}").isNotNull(), format_string(template, f"mean_{name}"))
        for name, template in templates.LEADER_MEANS.items()
    ]
    top_runner_profiles_df = race_views.profile_top_runners(predictions).select(
        "race_id",
        "leader_count",
        "track_conditions",
        nullif(concat_ws("、", *formatted_means), lit("")).alias("leader_means"),
    )
    return (
        _concat_lines_by_race(ranked_df, lines)
        .fillna(templates.EMPTY_LIST, error_types)
        .join(top_runner_profiles_df, "race_id")
    )


def _concat_lines_by_race(
    ranked_df: DataFrame, lines: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each race's date, misclassification counts and text lines.

    Each expression in `lines` is concatenated in rank order, or is null if it yields no lines.
    """

    def concat_lines(line: Column, order_col: str) -> Column:
        return when(
            count(line) > 0, array_join(collect_in_rank_order(line, order_col), "\n")
        )

    pages_df = (
        ranked_df.withColumns({**lines, "page": floor(col("race_rank") / PAGE_LINES)})
        .groupBy("race_id", "page")
        .agg(
            F.min("race_date").alias("race_date"),
            F.max("top3_probability").alias("top_probability"),
            *race_views.misclassification_count_exprs(),
            *[concat_lines(col(name), "race_rank").alias(name) for name in lines],
        )
    )
    return pages_df.groupBy("race_id").agg(
        F.min("race_date").alias("race_date"),
        F.max("top_probability").alias("top_probability"),
        *[
            F.sum(name).alias(name)
            for name in ("runner_count", "false_negatives", "false_positives")
        ],
        *[concat_lines(col(name), "page").alias(name) for name in lines],
    )
