"""Jobs that generate explanations for scored races and write and fetch their reports."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from podium.errors import DataError
from podium.functions.racing import DECISION_THRESHOLD
from podium.operators import race_views
from podium.operators.splits import TRAIN_RATIO
from podium.plans.training import score_final_model
from podium.reporting import explanations
from podium.reporting.digests import compute_overall_stats
from podium.reporting.reports import compose_reports, render_race_texts
from podium.reporting.service import Connector, request_drafts
from podium.schema import DRAFT_SCHEMA
from podium.session import local_table, stage
from podium.sources.batches import KeyedTable
from podium.sources.tables import Source, open_input, read_table, write_table


def current_drafts_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the table that stores the latest draft for each race."""
    return KeyedTable(
        spark, f"{store}/current_drafts", ["race_id"], explanations.DRAFT_ORDER
    )


def merge_drafts(
    spark: SparkSession, predictions: Source, drafts: Source, store: str
) -> DataFrame:
    """Upsert the latest service draft per race and return each race's current draft and source.

    Races with no draft, or whose latest draft is invalid, fall back to the local explanation.
    Maintains `current_drafts`.
    """
    table = current_drafts_table(spark, store)
    table.upsert(explanations.get_latest_drafts(open_input(spark, drafts, store)))
    races = open_input(spark, predictions, store).select("race_id").distinct()
    return explanations.with_current_draft(races, table.read()).select(
        "race_id", "draft_id", "source", "body"
    )


def explain_races(
    spark: SparkSession,
    predictions: Source,
    store: str,
    *,
    service: Connector | None = None,
    service_model: str = "unnamed",
    connections: int | None = None,
    timeout: float = 60.0,
    requests_per_batch: int = 10_000,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Generate an explanation for each scored race, via `service` if given and locally otherwise.

    Failed, empty, prohibited and heading-only responses also fall back to the local explanation.
    Races that already have a valid response are not requested again, and responses are saved about
    every `requests_per_batch` requests, so an interruption wastes few paid calls. The review of
    prediction misses treats a probability of at least `threshold` as a high rating.
    Writes `explanations`; appends to `drafts`; maintains `current_drafts`.
    """

    def read_validated_drafts() -> DataFrame:
        return explanations.mark_heading_only_drafts_empty(
            _read_current_drafts(spark, store)
        )

    predictions_df = open_input(spark, predictions, store)
    if service:
        valid_drafts = read_validated_drafts().filter(col("body").isNotNull())
        prompts = explanations.build_prompts(predictions_df).select("race_id", "prompt")
        requests = stage(prompts.join(valid_drafts, "race_id", "left_anti"))
        batch_count = math.ceil(requests.count() / requests_per_batch)
        for batch in range(batch_count):
            batch_requests = requests.filter(
                pmod(xxhash64("race_id"), batch_count) == batch
            )
            responses = request_drafts(
                batch_requests, service, service_model, connections, timeout
            )
            drafts = write_table(responses, f"{store}/drafts")
            current_drafts_table(spark, store).upsert(
                explanations.get_latest_drafts(drafts)
            )
    fallback_df = explanations.build_local_explanations(predictions_df, threshold)
    explanations_df = explanations.with_current_draft(
        fallback_df, read_validated_drafts()
    ).select(
        "race_id",
        "source",
        coalesce("verdict", lit("not_asked")).alias("service_verdict"),
        coalesce("body", "explanation").alias("explanation"),
        "miss_review",
    )
    return write_table(explanations_df, f"{store}/explanations")


def write_reports(
    spark: SparkSession,
    predictions: Source,
    store: str,
    *,
    drafts: Source | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Write a Markdown analysis report for every scored race.

    Explanations come from `drafts` if given, otherwise from the store's `current_drafts`. Writes
    `reports` as one table sorted by file name, to avoid creating millions of small files.
    """
    if drafts is None:
        latest_drafts = _read_current_drafts(spark, store)
    else:
        latest_drafts = explanations.get_latest_drafts(open_input(spark, drafts, store))
    reports = compose_reports(
        open_input(spark, predictions, store), latest_drafts, threshold
    )
    return _write_reports(reports, store)


def analyse_held_out_races(
    spark: SparkSession,
    data: Source,
    model: str,
    store: str,
    *,
    threshold: float = DECISION_THRESHOLD,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Score, evaluate, explain and report on every held-out race using the saved final model.

    `data` is the 20-feature table (CSV or Parquet), and its split must match the model's. Does not
    retrain. Writes `predictions`, and `reports` with each race's texts and the overall counts.
    """
    features_df = stage(open_input(spark, data, store))
    predictions = score_final_model(
        spark, features_df, model, store, train_ratio=train_ratio
    )
    stats = compute_overall_stats(predictions, source=features_df)
    count_columns = ("source_rows", "evaluation_rows", "missing_cells")
    reports = render_race_texts(
        predictions, _read_current_drafts(spark, store), stats, threshold
    ).select(
        "race_id",
        "race_date",
        "file_name",
        "runner_count",
        "top_probability",
        *[lit(stats[name]).cast("bigint").alias(name) for name in count_columns],
        lit(stats["exact_roc_auc"]).cast("double").alias("roc_auc"),
        "prediction_table",
        "explanation",
        col("miss_review").alias("review"),
        "report",
    )
    return _write_reports(reports, store)


def fetch_report(spark: SparkSession, store: str, file_name: str) -> str:
    """Fetch the Markdown text of one stored report, such as race_analysis_{race_id}.md."""
    reports = read_table(spark, f"{store}/reports")
    row = reports.filter(col("file_name") == file_name).select("report").first()
    if row is None:
        raise DataError(f"there is no report named {file_name}")
    return row.report


def list_races(spark: SparkSession, predictions: str) -> DataFrame:
    """List the scored races by date and course."""
    index = race_views.race_index(read_table(spark, predictions))
    return index.orderBy("race_date", "racecourse", "list_position")


def show_race(spark: SparkSession, predictions: str, race_id: str) -> DataFrame:
    """Return a race's runners ranked by predicted top-3 probability, with their actual finish."""
    return race_views.get_race_ranking(read_table(spark, predictions), race_id)


def _write_reports(reports: DataFrame, store: str) -> DataFrame:
    """Write reports range-partitioned by `file_name`, so a lookup can skip all other files."""
    return write_table(reports.orderBy("file_name"), f"{store}/reports")


def _read_current_drafts(spark: SparkSession, store: str) -> DataFrame:
    table = current_drafts_table(spark, store)
    if table.last_batch:
        return table.read()
    return explanations.get_latest_drafts(local_table(spark, [], DRAFT_SCHEMA))
