"""Markdown analysis reports for scored races."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from podium.functions.display import fill_template
from podium.functions.racing import DECISION_THRESHOLD
from podium.functions.text import relabel, remove_headings
from podium.reporting import templates
from podium.reporting.digests import SummaryStats, compute_overall_stats
from podium.reporting.explanations import (
    summarize_with_explanations,
    with_current_draft,
)


def compose_reports(
    predictions: DataFrame,
    latest_drafts: DataFrame,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Build each race's `report`: runners, misclassifications, explanation and overall metrics.

    Uses the race's latest draft if it passed screening, and the local explanation otherwise.
    """
    reports = render_race_texts(
        predictions, latest_drafts, compute_overall_stats(predictions), threshold
    )
    return reports.select(
        "race_id", "file_name", "runner_count", "prediction_table", "report"
    )


def render_race_texts(
    predictions: DataFrame,
    latest_drafts: DataFrame,
    stats: SummaryStats,
    threshold: float,
) -> DataFrame:
    """Return the output of `summarize_with_explanations` plus each `report` and its `file_name`."""
    report = fill_template(
        templates.REPORT,
        explanation=coalesce("body", remove_headings("explanation")),
        origin=relabel(col("source"), templates.SOURCE_LABELS),
        **stats,
    )
    races = with_current_draft(
        summarize_with_explanations(predictions, stats, threshold), latest_drafts
    )
    file_name = fill_template("race_analysis_{race_id}.md")
    return races.withColumns({"file_name": file_name, "report": report})
