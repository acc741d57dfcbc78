from datetime import date

import pytest

from podium.errors import DataError
from podium.operators.cleaning import clean_lines
from podium.operators.triage import describe_duplicates
from podium.plans.conversion import extract_conditions, triage_feed
from podium.sources.tables import read_table
from tests.helpers import collect_column, make_feed_df, make_feed_line


def clean_field_values(spark, field, raw_values, output_column=None):
    cleaned_df = clean_lines(
        make_feed_df(spark, [make_feed_line(**{field: value}) for value in raw_values])
    )
    return collect_column(cleaned_df, output_column or field, by="source_row")


def test_only_finite_ascii_decimals_parse_as_numbers(spark):
    valid_numbers = {
        " 7": 7,
        "07": 7,
        "7.": 7,
        "+7": 7,
        "\u3000-.5\n": -0.5,
        "1.6E3": 1600,
        "1e-999": 0,
    }
    # Synthetic values, deliberately corrupted for this test.
    invalid_numbers = [
        "55d",
        "0123456789f",
        "1,600",
        "４８０",
        "inf",
        "NaN",
        "0x10",
        "1e999",
        "9" * 400,
        "1 2",
        "7\x01",
    ]
    incomplete_numbers = [".", "-", "e1", "", None]
    expected = [
        *valid_numbers.values(),
        *[None] * len(invalid_numbers + incomplete_numbers),
    ]
    assert (
        clean_field_values(
            spark, "age", [*valid_numbers, *invalid_numbers, *incomplete_numbers]
        )
        == expected
    )


def test_counters_must_be_integers_from_0_to_99(spark):
    raw_values = ["0", "99", "7.0", "1e1", "100", "-1", "7.5", "1e30"]
    assert clean_field_values(spark, "race_number", raw_values) == [
        0,
        99,
        7,
        10,
        None,
        None,
        None,
        None,
    ]


def test_text_cleaning_only_trims_surrounding_whitespace(spark):
    raw_values = ["\u3000Ａ b\t", "\xa0x ", "\u200bx", " \r\n", ""]
    assert clean_field_values(spark, "horse_name", raw_values) == [
        "Ａ b",
        "x",
        "\u200bx",
        None,
        None,
    ]


def test_abbreviated_labels_are_expanded(spark):
    assert clean_field_values(spark, "sex", ["セ", " セン", "牝", None]) == [
        "せん",
        "せん",
        "牝",
        None,
    ]
    assert clean_field_values(spark, "surface", ["ダ", "障害"]) == ["ダート", "障害"]
    assert clean_field_values(spark, "track_condition", ["稍", "不", "重"]) == [
        "稍重",
        "不良",
        "重",
    ]


def test_non_positive_horse_weight_becomes_null(spark):
    assert clean_field_values(spark, "horse_weight", ["0", "-1", "0.5"]) == [
        None,
        None,
        0.5,
    ]


def test_race_date_and_id_are_null_if_any_component_is_invalid(spark):
    lines = [
        make_feed_line(
            year_2digit="00",
            month=2,
            day=29,
            racecourse=" 中\u3000山 ",
            race_number="+11",
        ),
        make_feed_line(year_2digit=19, month=2, day=29),
        make_feed_line(month=0),
        make_feed_line(meeting_day=""),
    ]
    cleaned_df = clean_lines(make_feed_df(spark, lines))
    assert collect_column(cleaned_df, "race_date", "source_row") == [
        date(2000, 2, 29),
        None,
        None,
        date(2020, 1, 1),
    ]
    assert collect_column(cleaned_df, "race_id", "source_row") == [
        "R20000229_中山_01_01_11",
        None,
        None,
        None,
    ]


def test_feed_with_missing_columns_is_rejected(spark):
    with pytest.raises(DataError, match="missing columns dam, sire"):
        clean_lines(make_feed_df(spark, [make_feed_line()]).drop("sire", "dam"))


def test_triage_assigns_first_matching_verdict(spark, output):
    cases = [
        ("accepted", make_feed_line(horse_id="a")),
        ("missing_identifier", make_feed_line(horse_id="a", jockey_id=" ", month=13)),
        ("missing_identifier", make_feed_line(horse_id="a", jockey_id=None)),
        ("bad_date", make_feed_line(horse_id="b", month=13, race_number="x")),
        ("bad_race_key", make_feed_line(horse_id="c", race_number="11R")),
        ("duplicate_runner", make_feed_line(horse_id="d")),
        (
            "duplicate_runner",
            make_feed_line(horse_id=" d", race_number="01", race_status_code=1),
        ),
        ("no_result", make_feed_line(horse_id="e", finish_position=0, horse_name="")),
        ("no_result", make_feed_line(horse_id="f", race_status_code="?")),
        ("missing_name", make_feed_line(horse_id="g", horse_name="\u3000")),
    ]
    feed_df = make_feed_df(spark, [fields for _, fields in cases])

    verdicts_df = triage_feed(spark, feed_df.union(feed_df), output)

    assert collect_column(verdicts_df, "verdict", "source_row") == [
        verdict for verdict, _ in cases
    ]
    quarantined = collect_column(
        read_table(spark, f"{output}/quarantine"), "raw", "source_row"
    )
    assert [raw.asDict() for raw in quarantined] == [fields for _, fields in cases[1:]]


def test_describe_duplicates_flags_conflicting_lines(spark):
    equivalent_lines = [
        make_feed_line(horse_id="a", age="3"),
        make_feed_line(horse_id="a ", age="3.0", owner_name="other"),
    ]
    conflicting_lines = [
        make_feed_line(horse_id="b"),
        make_feed_line(horse_id="b"),
        make_feed_line(horse_id="b", horse_weight=None),
    ]
    feed_df = make_feed_df(
        spark, [*equivalent_lines, *conflicting_lines, make_feed_line(horse_id="c")]
    )
    duplicates_df = describe_duplicates(clean_lines(feed_df.union(feed_df))).drop(
        "race_id"
    )
    assert sorted(duplicates_df.collect()) == [
        ("a", 2, 1, 2, False),
        ("b", 3, 3, 5, True),
    ]


def test_extract_conditions_keeps_nulls_and_quarantines_invalid_field_sizes(
    spark, output
):
    field_sizes = {"a": "4", "b": "", "c": "0", "d": "-1", "e": "1e-320"}
    feed_df = make_feed_df(
        spark,
        [
            make_feed_line(horse_id=h, field_size=n, horse_number=6)
            for h, n in field_sizes.items()
        ],
    )
    conditions_df = extract_conditions(spark, feed_df, output)
    assert collect_column(conditions_df, "relative_horse_number", "horse_id") == [
        1.5,
        None,
        None,
    ]
    quarantine_df = read_table(spark, f"{output}/quarantine").select(
        "horse_id", "verdict"
    )
    assert sorted(quarantine_df.collect()) == [
        ("c", "bad_field_size"),
        ("d", "bad_field_size"),
    ]
