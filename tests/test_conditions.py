import pytest
from pyspark.sql.functions import col

from podium.errors import DataError
from podium.operators.validation import check_baseline_preserved
from podium.plans.features import add_race_conditions
from podium.sources.tables import read_table
from tests.helpers import CARD_SCHEMA, make_runner, make_runners_df, make_df


def make_card(horse, **overrides):
    defaults = {
        "racecourse": "東京",
        "race_class_name": "G1",
        "field_size": 4,
        "horse_number": 1,
    }
    return {**make_runner(horse=horse), **defaults, **overrides}


def test_each_row_is_matched_once_or_quarantined_with_reason(spark, output):
    horses = ["repeated", "absent", "revised", "blank", "empty field", "moved"]
    rows = [
        *[make_runner(horse=horse) for horse in horses],
        make_runner(horse="no gate", gate_number=None),
    ]
    cards = [
        make_card("repeated"),
        make_card("repeated"),
        make_card("repeated", racecourse="\u3000東京 "),
        make_card("revised"),
        make_card("revised", race_class_name="g1"),
        make_card("blank", race_class_name=" ", field_size=0),
        make_card("empty field", field_size=0, horse_number=2),
        make_card("moved", horse_number=2),
        make_card("no gate"),
        make_card("never ran"),
        make_card(None),
    ]

    matched_df = add_race_conditions(
        spark, make_runners_df(spark, rows), make_df(spark, cards, CARD_SCHEMA), output
    )

    assert matched_df.select(
        "horse_id", "racecourse", "relative_horse_number"
    ).collect() == [("repeated", "東京", 0.25)]
    quarantined = read_table(spark, f"{output}/quarantine").collect()
    assert {row.horse_id: (row.fault, row.card_count) for row in quarantined} == {
        "absent": ("no_card", 0),
        "revised": ("several_cards", 2),
        "blank": ("missing_value", 1),
        "empty field": ("bad_field_size", 1),
        "moved": ("gate_mismatch", 1),
        "no gate": ("gate_mismatch", 1),
    }


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.limit(1),
        lambda df: df.union(df),
        lambda df: df.withColumn("horse_weight", col("horse_weight") + 1e-9),
        lambda df: df.withColumns({"age": col("distance_m"), "distance_m": col("age")}),
    ],
    ids=["lost", "doubled", "changed", "null moved"],
)
def test_baseline_check_detects_any_change(spark, damage):
    baseline_df = make_runners_df(
        spark, [make_runner(horse="a", age=None), make_runner(horse="b")]
    )
    check_baseline_preserved(
        baseline_df,
        [baseline_df.filter("horse_id = 'a'"), baseline_df.filter("horse_id = 'b'")],
    )
    with pytest.raises(DataError, match="baseline rows"):
        check_baseline_preserved(baseline_df, [damage(baseline_df)])
