"""Derive the four pre-race condition features from the feed or from race cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from podium.functions.racing import relative_horse_number
from podium.functions.text import finite_or_null, strip_to_null
from podium.operators.validation import any_null, require_columns
from podium.schema import (
    CARD_COLUMNS,
    FINAL_FEATURES,
    MODEL_READY_COLUMNS,
    RACE_CONDITIONS,
    RUNNER_KEY,
)

_CARD_VALUE_COLUMNS = [name for name in CARD_COLUMNS if name not in RUNNER_KEY]


def bad_field_size() -> Column:
    return (col("field_size") <= 0).eqNullSafe(True)


def extract_race_conditions(runs: DataFrame) -> DataFrame:
    """Return the race conditions of accepted runs, excluding those with an invalid field size."""
    return (
        runs.filter(~bad_field_size())
        .withColumn("relative_horse_number", finite_or_null(relative_horse_number()))
        .select(*RUNNER_KEY, *RACE_CONDITIONS)
    )


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Deduplicate cards to one row per runner to prevent join fan-out.

    Accepts race cards or the output of `extract_race_conditions`. The output column `cards` holds
    each runner's distinct card count.
    """
    if "horse_number" not in cards.columns and "relative_horse_number" in cards.columns:
        # Round to remove the floating-point error introduced when the ratio was computed.
        horse_number = F.round(col("relative_horse_number") * col("field_size"), 9)
        cards = cards.withColumn("horse_number", horse_number)
    require_columns(cards, CARD_COLUMNS, "the race cards")
    return (
        cards.select(*CARD_COLUMNS)
        .withColumns(
            {name: strip_to_null(name) for name in ("racecourse", "race_class_name")}
        )
        .distinct()
        .groupBy(*RUNNER_KEY)
        .agg(
            count("*").alias("cards"),
            *[F.max(name).alias(name) for name in _CARD_VALUE_COLUMNS],
        )
    )


def join_cards(rows: DataFrame, cards: DataFrame) -> DataFrame:
    """Left join model-ready rows to cards, adding race conditions, `card_count` and `fault`."""
    return join_deduplicated_cards(rows, deduplicate_cards(cards))


def join_deduplicated_cards(
    rows: DataFrame, deduplicated_cards: DataFrame
) -> DataFrame:
    """Join as in `join_cards`, using cards already processed by `deduplicate_cards`."""
    require_columns(rows, MODEL_READY_COLUMNS, "the model-ready table")
    fault = (
        when(col("cards").isNull(), "no_card")
        .when(col("cards") > 1, "several_cards")
        .when(any_null(_CARD_VALUE_COLUMNS), "missing_value")
        .when(bad_field_size(), "bad_field_size")
        .when(~col("gate_number").eqNullSafe(col("horse_number")), "gate_mismatch")
    )
    return (
        rows.select(*MODEL_READY_COLUMNS)
        .join(deduplicated_cards, RUNNER_KEY, "left")
        .select(
            *MODEL_READY_COLUMNS,
            "racecourse",
            col("field_size").cast("double"),
            "race_class_name",
            relative_horse_number().alias("relative_horse_number"),
            fault.alias("fault"),
            zeroifnull("cards").alias("card_count"),
        )
    )


def select_matched_rows(joined_df: DataFrame) -> DataFrame:
    """Return the 20-feature table of `join_cards` rows that matched exactly one valid card."""
    return joined_df.filter(col("fault").isNull()).select(*FINAL_FEATURES.table_columns)


def select_unmatched_rows(joined_df: DataFrame) -> DataFrame:
    unmatched_df = joined_df.filter(col("fault").isNotNull())
    return unmatched_df.select(*MODEL_READY_COLUMNS, "fault", "card_count")
