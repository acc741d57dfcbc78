"""Explanations of scored races, generated locally or by a text service with output validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    lit,
    min_by,
    size,
    struct,
    when,
)

from podium.functions.display import (
    fill_template,
    format_percent,
    format_plain_number,
    format_integer,
)
from podium.functions.racing import DECISION_THRESHOLD, extract_race_number
from podium.functions.text import strip, remove_headings
from podium.operators import race_views
from podium.operators.ordering import newest_per_key
from podium.operators.validation import require_columns
from podium.reporting import templates
from podium.reporting.digests import (
    MAX_LISTED_RUNNERS,
    SummaryStats,
    compute_overall_stats,
    build_race_summaries,
)

# Betting and money terms that an explanation must not use.
PROHIBITED_TERMS = (
    "馬券",
    "賭け",
    "購入",
    "金額",
    "買い目",
    "オッズ",
    "利益",
    "買うべき",
    "本命",
    "おすすめ",
)

# Sort columns that order a race's drafts from oldest to newest.
DRAFT_ORDER = ["requested_at", "draft_id"]


def build_prompts(predictions: DataFrame) -> DataFrame:
    """Build a text service `prompt` for each race from its attributes and top eight runners."""
    runners = race_views.distinct_runners(
        predictions, "horse_name", *race_views.RACE_ATTRIBUTES
    )
    runner_line = fill_template(
        templates.REQUEST_LINE,
        gate=format_integer(col("gate_number")),
        percent=format_percent(col("top3_probability")),
    )
    prompt = fill_template(
        templates.REQUEST,
        race_number=extract_race_number("race_id"),
        distance=format_plain_number(col("distance_m")),
        field=format_plain_number(col("field_size")),
        **compute_overall_stats(predictions),
    )
    return (
        race_views.top_n_runners(runners, MAX_LISTED_RUNNERS)
        .groupBy("race_id")
        .agg(
            min_by(struct(*race_views.RACE_ATTRIBUTES), "race_rank").alias("facts"),
            F.max("race_rank").alias("listed_runners"),
            array_join(race_views.collect_in_rank_order(runner_line), "\n").alias(
                "runner_lines"
            ),
        )
        .select("race_id", "facts.*", "listed_runners", "runner_lines")
        .withColumn("prompt", prompt)
    )


def build_local_explanations(
    predictions: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Build each race's five-section `explanation` and `miss_review` without calling a service."""
    return summarize_with_explanations(
        predictions, compute_overall_stats(predictions), threshold
    ).select(
        "race_id",
        "runner_count",
        "false_negatives",
        "false_positives",
        "explanation",
        "miss_review",
    )


def summarize_with_explanations(
    predictions: DataFrame, stats: SummaryStats, threshold: float
) -> DataFrame:
    """Return race summaries with `explanation`, `miss_review` and `threshold` as a percentage."""
    summaries = build_race_summaries(predictions, threshold)
    return summaries.withColumn("threshold", lit(f"{100 * threshold:g}")).withColumns(
        {
            "explanation": fill_template(templates.LOCAL_EXPLANATION, **stats),
            "miss_review": fill_template(templates.MISS_REVIEW, **stats),
        }
    )


def blocked_terms() -> Column:
    """Return the prohibited terms found in `response_text`, in `PROHIBITED_TERMS` order."""
    matches = [
        when(col("response_text").contains(term), term) for term in PROHIBITED_TERMS
    ]
    return array_compact(array(*matches))


def draft_status() -> Column:
    return (
        when(col("response_text").isNull(), "failed")
        .when(strip("response_text") == "", "empty")
        .when(size(blocked_terms()) > 0, "blocked")
        .otherwise("accepted")
    )


def screen_drafts(drafts: DataFrame) -> DataFrame:
    """Return each draft's `verdict` and `blocked_terms` without shuffling the response text."""
    screened = drafts.withColumns(
        {"verdict": draft_status(), "blocked_terms": blocked_terms()}
    )
    return screened.select("draft_id", "race_id", "verdict", "blocked_terms").distinct()


def get_latest_drafts(drafts: DataFrame) -> DataFrame:
    """Return each race's latest draft with `verdict` and, if accepted, `body` without headings."""
    require_columns(drafts, ["race_id", *DRAFT_ORDER, "response_text"], "the drafts")
    body = when(col("verdict") == "accepted", remove_headings("response_text"))
    return (
        newest_per_key(drafts, ["race_id"], DRAFT_ORDER)
        .withColumn("verdict", draft_status())
        .select("race_id", *DRAFT_ORDER, "verdict", body.alias("body"))
    )


def mark_heading_only_drafts_empty(latest_drafts: DataFrame) -> DataFrame:
    """Mark drafts from `get_latest_drafts` as empty if they are blank after removing headings."""
    is_blank = strip("body") == ""
    return latest_drafts.withColumns(
        {
            "verdict": when(is_blank, "empty").otherwise(col("verdict")),
            "body": when(~is_blank, col("body")),
        }
    )


def with_current_draft(races: DataFrame, latest_drafts: DataFrame) -> DataFrame:
    """Left join races to the output of `get_latest_drafts` and add the explanation `source`."""
    source = when(col("body").isNotNull(), "service").otherwise("local")
    return races.join(latest_drafts, "race_id", "left").withColumn("source", source)
