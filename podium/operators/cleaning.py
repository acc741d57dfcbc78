"""Row-level parsing and type casting of the raw feed, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    transform,
    try_make_timestamp_ntz,
    when,
)

from podium.functions.racing import build_race_id
from podium.functions.text import parse_numbers, relabel, strip_to_null, two_digit_whole
from podium.operators.validation import require_columns
from podium.schema import FEED_FIELDS, IDENTITY_COLUMNS

CENTURY = 2000

# Maps the feed's abbreviated labels to their canonical forms.
CANONICAL_LABELS = {
    "sex": {"セ": "せん", "セン": "せん"},
    "surface": {"ダ": "ダート"},
    "track_condition": {"稍": "稍重", "不": "不良"},
}

_TEXT_FIELDS = (
    "racecourse",
    "race_class_name",
    "horse_id",
    "horse_name",
    "jockey_id",
    *CANONICAL_LABELS,
)
_DATE_FIELDS = ("year_2digit", "month", "day")
_INTEGER_FIELDS = (
    *_DATE_FIELDS,
    "meeting_round",
    "meeting_day",
    "race_number",
    "finish_position",
)
_NUMBER_FIELDS = (
    "age",
    "distance_m",
    "horse_number",
    "carried_weight",
    "horse_weight",
    "field_size",
    "race_status_code",
)
_FILTERED_COLUMNS = (*IDENTITY_COLUMNS, "racecourse", "valid_result")

CLEAN_COLUMNS = [
    "race_id",
    "race_date",
    "racecourse",
    "meeting_round",
    "meeting_day",
    "race_number",
    "race_class_name",
    "horse_id",
    "horse_name",
    "jockey_id",
    "sex",
    "surface",
    "track_condition",
    "age",
    "distance_m",
    "gate_number",
    "carried_weight",
    "horse_weight",
    "field_size",
    "finish_position",
    "valid_result",
]


def with_raw_fields(feed: DataFrame) -> DataFrame:
    """Add a `raw` struct that preserves the 52 source fields alongside the cleaned columns."""
    require_columns(feed, FEED_FIELDS, "the result feed")
    return feed.withColumn("raw", struct(*FEED_FIELDS))


def clean_lines(
    feed: DataFrame, passthrough_cols: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Trim text, parse numbers, normalise labels and derive the race date and key for each line.

    Unparseable values become null. Columns in `passthrough_cols` are returned unchanged.
    """
    require_columns(feed, [*passthrough_cols, *FEED_FIELDS], "the result feed")
    # Parse numbers with array transforms. With one expression per field, the generated code is too
    # large for the JVM to compile and runs several times slower.
    parsed_df = feed.select(
        *passthrough_cols,
        *[strip_to_null(name).alias(name) for name in _TEXT_FIELDS],
        transform(parse_numbers(_INTEGER_FIELDS), two_digit_whole).alias("wholes"),
        parse_numbers(_NUMBER_FIELDS).alias("numbers"),
    )
    fields = {"wholes": _INTEGER_FIELDS, "numbers": _NUMBER_FIELDS}
    numeric_exprs = [
        f"{kind}[{i}] AS {name}"
        for kind in fields
        for i, name in enumerate(fields[kind])
    ]
    typed_df = parsed_df.selectExpr(
        *passthrough_cols, *_TEXT_FIELDS, *numeric_exprs
    ).withColumns(
        {
            **{
                name: relabel(col(name), labels)
                for name, labels in CANONICAL_LABELS.items()
            },
            "gate_number": col("horse_number"),
            # The feed reports a horse that was not weighed as 0 kg.
            "horse_weight": when(col("horse_weight") > 0, col("horse_weight")),
        }
    )
    race_timestamp = try_make_timestamp_ntz(
        col("year_2digit") + CENTURY, "month", "day", lit(0), lit(0), lit(0)
    )
    is_valid_result = (col("race_status_code") == 0) & (col("finish_position") > 0)
    keyed_df = typed_df.withColumn(
        "race_date", race_timestamp.cast("date")
    ).withColumns(
        {"race_id": build_race_id(), "valid_result": is_valid_result.eqNullSafe(True)}
    )
    return prevent_filter_pushdown(keyed_df, _FILTERED_COLUMNS).select(
        *passthrough_cols, *CLEAN_COLUMNS
    )


def prevent_filter_pushdown(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on `columns` so downstream filters do not repeat their parsing.

    The optimizer pushes a filter below a projection by inlining the projected expressions once per
    reference. It cannot push the filter through a generator, even one that yields a single row.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, inline(array(struct(*columns))))
