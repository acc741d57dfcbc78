"""Per-race views of predictions: index, overview, ranking, misclassifications and top runners.

Stored predictions may contain exact duplicates, so every view counts each runner only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from podium.errors import DataError
from podium.functions.display import format_or_unknown
from podium.functions.racing import (
    DECISION_THRESHOLD,
    runner_ranking_order,
    is_top3_finish,
    predicted_target,
    is_predicted_top3,
    extract_race_number,
    target,
)
from podium.operators.ordering import top_n_per_group, with_position
from podium.operators.validation import require_columns
from podium.schema import IDENTITY_COLUMNS, RUNNER_KEY

HIGH_BUT_MISSED = "high_but_missed"
LOW_BUT_PLACED = "low_but_placed"

RACE_ATTRIBUTES = [
    "race_date",
    "racecourse",
    "distance_m",
    "surface",
    "track_condition",
    "race_class_name",
    "field_size",
]

TOP_RUNNER_COUNT = 3
TOP_RUNNER_FEATURES = (
    "gate_number",
    "age",
    "distance_m",
    "carried_weight",
    "avg_finish_last3",
    "top3_rate_last5",
)


def distinct_runners(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ranking columns and `extra_cols`, deduplicated to one row per runner."""
    ranking_cols = [*RUNNER_KEY, "gate_number", "top3_probability", "finish_position"]
    required_cols = list(dict.fromkeys([*ranking_cols, *extra_cols]))
    require_columns(predictions, required_cols, "the predictions")
    return predictions.select(*required_cols).distinct()


def with_race_rank(runners: DataFrame) -> DataFrame:
    ranked_df = with_position(runners, ["race_id"], runner_ranking_order(), "race_rank")
    return ranked_df.withColumn("race_rank", col("race_rank").cast("int"))


def top_n_runners(runners: DataFrame, n: int) -> DataFrame:
    """Return the `n` highest-scored runners in each race, with their `race_rank`."""
    return top_n_per_group(runners, ["race_id"], runner_ranking_order(), n, "race_rank")


def collect_in_rank_order(value: Column, rank_col: str = "race_rank") -> Column:
    """Aggregate non-null values into an array ordered by `rank_col`."""
    ranked_value = when(value.isNotNull(), struct(rank_col, value.alias("value")))
    return sort_array(collect_list(ranked_value))["value"]


def rank_runners(predictions: DataFrame) -> DataFrame:
    """Return every runner with its predicted rank in the race and its actual finish position."""
    return with_race_rank(distinct_runners(predictions, *IDENTITY_COLUMNS)).select(
        *IDENTITY_COLUMNS,
        "gate_number",
        "top3_probability",
        "finish_position",
        target().alias("target"),
        predicted_target().alias("predicted_target"),
        "race_rank",
    )


def get_race_ranking(predictions: DataFrame, race_id: str) -> DataFrame:
    """Return one race's runners, highest score first. Raise `DataError` for an unknown race."""
    race_df = predictions.filter(col("race_id") == race_id)
    if race_df.isEmpty():
        raise DataError(f"there are no predictions for the race {race_id}")
    return rank_runners(race_df).orderBy("race_rank")


def race_index(predictions: DataFrame) -> DataFrame:
    """List the scored races, each with a label and its position within its date and racecourse."""
    meeting_cols = ["race_date", "racecourse"]
    gate_order = struct(col("gate_number").isNull(), "gate_number", "horse_id")
    races_df = (
        predictions.filter(col("racecourse").isNotNull())
        .groupBy(*meeting_cols, "race_id")
        .agg(min_by("race_class_name", gate_order).alias("race_class_name"))
        .withColumn("race_number", extract_race_number("race_id"))
    )
    label_parts = [
        format_or_unknown(col(name))
        for name in (*meeting_cols, "race_number", "race_class_name")
    ]
    order_by = [asc_nulls_last("race_number"), asc("race_id")]
    return with_position(races_df, meeting_cols, order_by, "list_position").select(
        *meeting_cols,
        "race_id",
        "race_number",
        "race_class_name",
        format_string("%s｜%s｜%sR｜%s", *label_parts).alias("label"),
        col("list_position").cast("int"),
    )


def race_overviews(predictions: DataFrame) -> DataFrame:
    """Return each race's attributes, taken from its top-ranked runner, and that runner's result."""
    return top_n_runners(
        distinct_runners(predictions, "horse_name", *RACE_ATTRIBUTES), 1
    ).select(
        "race_id",
        extract_race_number("race_id").alias("race_number"),
        *RACE_ATTRIBUTES,
        col("horse_name").alias("leader_name"),
        col("top3_probability").alias("leader_probability"),
        col("finish_position").alias("leader_finish"),
    )


def miss_kind(threshold: float = DECISION_THRESHOLD) -> Column:
    """Label false positives and false negatives, returning null otherwise.

    A probability equal to the threshold counts as a positive prediction.
    """
    pred_top3 = col("top3_probability") >= threshold
    return when(pred_top3 & ~is_top3_finish(), HIGH_BUT_MISSED).when(
        ~pred_top3 & is_top3_finish(), LOW_BUT_PLACED
    )


def list_misclassifications(
    predictions: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the misclassified runners, numbered within each race and misclassification type."""
    misclassified_df = predictions.withColumn("miss_kind", miss_kind(threshold)).dropna(
        subset="miss_kind"
    )
    runners = distinct_runners(misclassified_df, "horse_name", "miss_kind")
    ranked_df = with_position(
        runners, ["race_id", "miss_kind"], runner_ranking_order(), "list_position"
    )
    return ranked_df.select(
        *RUNNER_KEY,
        "miss_kind",
        col("list_position").cast("int"),
        "horse_name",
        "top3_probability",
        "finish_position",
    )


def misclassification_count_exprs() -> list[Column]:
    """Return runner, false negative and false positive count expressions for deduplicated rows."""
    return [
        count("*").alias("runner_count"),
        count_if(is_top3_finish() & ~is_predicted_top3()).alias("false_negatives"),
        count_if(~is_top3_finish() & is_predicted_top3()).alias("false_positives"),
    ]


def count_misclassifications(predictions: DataFrame) -> DataFrame:
    return (
        distinct_runners(predictions)
        .groupBy("race_id")
        .agg(*misclassification_count_exprs())
    )


def profile_top_runners(predictions: DataFrame) -> DataFrame:
    """Return feature means and track conditions for the three top-ranked runners in each race."""
    runners = distinct_runners(predictions, *TOP_RUNNER_FEATURES, "track_condition")
    conditions = array_distinct(collect_in_rank_order(col("track_condition")))
    conditions_label = when(size(conditions) > 0, array_join(conditions, "・"))
    return (
        top_n_runners(runners, TOP_RUNNER_COUNT)
        .groupBy("race_id")
        .agg(
            count("*").cast("int").alias("leader_count"),
            *[avg(name).alias(f"mean_{name}") for name in TOP_RUNNER_FEATURES],
            conditions_label.alias("track_conditions"),
        )
    )
