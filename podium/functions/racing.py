"""Horse racing domain rules: top-three labels, race keys and runner ranking."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    date_format,
    desc,
    exp,
    lit,
    lpad,
    regexp_extract,
    try_divide,
    when,
)

from podium.functions.text import remove_whitespace

MAX_PLACING_POSITION = 3
DECISION_THRESHOLD = 0.5

# Distances in metres at which a new band begins.
DISTANCE_BAND_EDGES = range(1000, 2601, 200)
DISTANCE_BANDS = (
    f"under_{DISTANCE_BAND_EDGES[0]}",
    *(
        f"{edge}_{edge + DISTANCE_BAND_EDGES.step - 1}"
        for edge in DISTANCE_BAND_EDGES[:-1]
    ),
    f"{DISTANCE_BAND_EDGES[-1]}_and_over",
)


def is_top3_finish() -> Column:
    """Return whether the runner finished in the top three."""
    return col("finish_position") <= MAX_PLACING_POSITION


def target() -> Column:
    """Return the target label. It is always derived, never read from the input."""
    return is_top3_finish().cast("int")


def log_odds_to_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def is_predicted_top3() -> Column:
    return col("top3_probability") > DECISION_THRESHOLD


def predicted_target() -> Column:
    return is_predicted_top3().cast("int")


def runner_ranking_order() -> list[Column]:
    """Return deterministic sort keys for a race: descending probability, then gate, then horse."""
    return [desc("top3_probability"), asc_nulls_last("gate_number"), asc("horse_id")]


def build_race_id() -> Column:
    """Build the race key, such as R20200105_東京_01_02_11, or null if any component is null."""
    parts = [lit("R"), date_format("race_date", "yyyyMMdd")]
    parts += [lit("_"), remove_whitespace("racecourse")]
    for column in ("meeting_round", "meeting_day", "race_number"):
        parts += [lit("_"), lpad(col(column).cast("string"), 2, "0")]
    return concat(*parts)


def extract_race_number(race_id: Column | str) -> Column:
    """Extract the number after the last underscore of a race key, or null if there is none."""
    return regexp_extract(race_id, r"_([0-9]++)\z", 1).try_cast("bigint")


def distance_band(metres: Column) -> Column:
    """Return the `DISTANCE_BANDS` index for a distance. Lower bounds are inclusive."""
    band = when(metres >= DISTANCE_BAND_EDGES[-1], len(DISTANCE_BAND_EDGES))
    for index, edge in enumerate(DISTANCE_BAND_EDGES):
        band = band.when(metres < edge, index)
    return band


def relative_horse_number() -> Column:
    """Return the gate number divided by the field size, or null if the field size is zero."""
    return try_divide("gate_number", "field_size")
