import pytest

from podium.errors import DataError
from podium.operators import history
from podium.operators.triage import extract_accepted_runs
from podium.plans import features
from podium.plans.conversion import TriagedFeed
from podium.queries.sql import load_sql
from podium.schema import FORM_FEATURES
from podium.session import stage
from podium.sources.tables import read_csv_table, read_table
from tests.helpers import (
    assert_same_rows,
    collect_column,
    connect_duckdb,
    make_feed_df,
    make_feed_line,
    plan_nodes,
    make_runner,
    make_runners_df,
    random_feed_lines,
)


def convert_to_model_ready(spark, lines):
    return history.model_ready(TriagedFeed.of(make_feed_df(spark, lines)).runs())


@pytest.fixture(scope="module")
def careers(spark):
    """Return each horse's model-ready rows in race order. Each horse covers one history rule."""
    lines_by_horse = {
        "debut": [make_feed_line()],
        "same slot": [
            make_feed_line(racecourse="京都"),
            make_feed_line(racecourse="東京", finish_position=9),
        ],
        "same day": [
            make_feed_line(race_number=1),
            make_feed_line(race_number=2, horse_weight=478),
        ],
        "scratched": [
            make_feed_line(0),
            make_feed_line(5, race_status_code=1, horse_weight=500),
            make_feed_line(9),
        ],
        "unweighed": [
            make_feed_line(0),
            make_feed_line(1, horse_weight=0),
            make_feed_line(2),
        ],
        "rested": [make_feed_line(0), make_feed_line(180), make_feed_line(181)],
        "veteran": [make_feed_line(day, finish_position=day + 1) for day in range(7)],
        "unknown going": [
            make_feed_line(day, distance_m="", surface="") for day in (0, 1)
        ],
        "crowded slot": [
            *[
                make_feed_line(
                    racecourse=f"c{n}", finish_position=n, horse_weight=400 + n
                )
                for n in range(1, 9)
            ],
            make_feed_line(1),
        ],
    }
    lines = [
        {**run, "horse_id": horse, "jockey_id": horse}
        for horse in lines_by_horse
        for run in lines_by_horse[horse]
    ]
    rows = sorted(
        convert_to_model_ready(spark, lines).collect(), key=lambda row: row.race_id
    )
    return {
        horse: [row for row in rows if row.horse_id == horse]
        for horse in lines_by_horse
    }


def test_debut_history_features_are_null_except_start_count(careers):
    (row,) = careers["debut"]
    assert [row[name] for name in FORM_FEATURES] == [None, None, 0, None, None]
    assert (row.distance_top3_rate, row.surface_top3_rate, row.jockey_top3_rate) == (
        None,
    ) * 3


def test_history_excludes_races_with_same_date_and_number(careers):
    for row in careers["same slot"]:
        assert (row.avg_finish_last3, row.surface_top3_rate, row.jockey_top3_rate) == (
            None,
        ) * 3


def test_earlier_same_day_race_counts_as_history_but_not_recent_start(careers):
    row = careers["same day"][-1]
    assert [row[name] for name in FORM_FEATURES] == [-2, 0, 0, 1, 1]


def test_history_excludes_irregular_results(careers):
    _, row = careers["scratched"]
    assert (row.weight_change, row.days_since_last, row.starts_last_180d) == (0, 9, 1)


def test_weight_change_does_not_skip_null_weights(careers):
    assert [row.weight_change for row in careers["unweighed"]] == [None, None, None]


def test_recent_starts_use_inclusive_180_day_window(careers):
    assert [row.starts_last_180d for row in careers["rested"]] == [0, 1, 1]


def test_recent_form_uses_last_three_and_five_runs(careers):
    row = careers["veteran"][-1]
    assert (row.avg_finish_last3, row.top3_rate_last5, row.distance_top3_rate) == (
        5,
        0.4,
        0.5,
    )


def test_null_distance_or_surface_yields_null_rate(careers):
    row = careers["unknown going"][-1]
    assert (row.distance_top3_rate, row.surface_top3_rate, row.top3_rate_last5) == (
        None,
        None,
        1,
    )


def test_runs_within_slot_are_ordered_by_racecourse(careers):
    row = careers["crowded slot"][-1]
    assert [row[name] for name in FORM_FEATURES] == [480 - 408, 1, 8, 7, 0]


def test_unskewed_history_uses_one_horse_shuffle_and_one_jockey_join(spark):
    runs_df = TriagedFeed.of(make_feed_df(spark, random_feed_lines(50, seed=1))).runs()
    assert plan_nodes(history.with_horse_history(runs_df)).count("ShuffleExchange") == 1
    nodes = plan_nodes(history.model_ready(runs_df))
    assert (
        nodes.count("ShuffleExchange") <= 3
        and sum("Join" in node for node in nodes) == 1
    )


@pytest.mark.parametrize(
    "extend", [history.with_history_counts, history.with_distance_band_rate]
)
def test_skew_handling_produces_same_rows_as_default_plan(spark, monkeypatch, extend):
    model_ready_df = stage(
        convert_to_model_ready(spark, random_feed_lines(400, seed=3))
    )
    expected = extend(model_ready_df).collect()
    monkeypatch.setattr(history, "ORDINARY_RUNS", 50)
    assert "Union" in plan_nodes(actual_df := extend(model_ready_df))
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("seed, ordinary_runs", [(1, 1000), (2, 1000), (2, 60), (3, 0)])
def test_random_feed_conversion_matches_reference_sql(
    spark, monkeypatch, seed, ordinary_runs
):
    monkeypatch.setattr(history, "ORDINARY_RUNS", ordinary_runs)
    lines = random_feed_lines(700, seed)
    connection = connect_duckdb(race_results=make_feed_df(spark, lines))
    expected = connection.sql(load_sql("model_ready")).fetchall()
    assert_same_rows(convert_to_model_ready(spark, lines[::-1]).collect(), expected)


def test_results_do_not_leak_into_features_of_same_or_earlier_slot(spark):
    lines = random_feed_lines(300, seed=3)

    def is_last_slot(fields):
        return (fields["year_2digit"], fields["race_number"]) == ("21", "11")

    flipped_lines = [
        (
            {**fields, "finish_position": str(9 - int(fields["finish_position"]))}
            if is_last_slot(fields) and fields["finish_position"] != "0"
            else fields
        )
        for fields in lines
    ]
    assert flipped_lines != lines
    before, after = (
        convert_to_model_ready(spark, feed).drop("finish_position").collect()
        for feed in (lines, flipped_lines)
    )
    assert_same_rows(after, before)


def test_current_history_matches_reference_sql(spark):
    feed_df = make_feed_df(spark, random_feed_lines(400, seed=4))
    runs_df = extract_accepted_runs(feed_df)
    connection = connect_duckdb(race_results=feed_df)
    expected = connection.sql(load_sql("history_state")).fetchall()
    state_df = history.compute_current_history(runs_df, history.jockey_tallies(runs_df))
    assert_same_rows(state_df.collect(), expected)


def test_history_counts_order_by_race_number_and_quarantine_unparseable_ids(
    spark, output
):
    race_ids = ["a_9", "b_010", "c_10", "d_1234", "e_x", "f_１", "12", "g_1\n"]
    runners_df = make_runners_df(
        spark, [make_runner(race_id=race_id, surface=None) for race_id in race_ids]
    )

    counts_df = features.add_history_counts(spark, runners_df, output)

    assert collect_column(counts_df, "horse_history_count", "race_id") == [0, 1, 1, 3]
    assert collect_column(counts_df, "jockey_history_count", "race_id") == [0, 1, 1, 3]
    assert collect_column(counts_df, "has_distance_history", "race_id") == [0, 1, 1, 1]
    assert collect_column(counts_df, "surface_history_count", "race_id") == [0, 0, 0, 0]
    quarantine_df = read_table(spark, f"{output}/quarantine")
    assert collect_column(quarantine_df, "race_id", "race_id") == sorted(race_ids[4:])
    audit_df = read_csv_table(
        spark, f"{output}/history_audit", "check_name string, mismatch_count int"
    )
    assert dict(audit_df.collect())["surface_history_mismatch"] == 4


def test_boundary_distance_belongs_to_upper_band(spark, output):
    starts = [
        (999.0, 1),
        (1000.0, 9),
        (1199.5, 1),
        (1100.0, 1),
        (1200.0, 1),
        (-5.0, 1),
        (None, 1),
        (None, 1),
    ]
    rows = [
        make_runner(day, distance_m=distance, finish_position=finish)
        for day, (distance, finish) in enumerate(starts)
    ]
    band_rates_df = features.add_distance_band_rate(
        spark, make_runners_df(spark, rows), output
    )
    assert collect_column(band_rates_df, "distance_band_top3_rate", "race_id") == [
        None,
        None,
        0,
        0.5,
        None,
        1,
        None,
        None,
    ]


def test_experiments_reject_empty_baseline_or_missing_columns(spark, output):
    with pytest.raises(DataError, match="no rows"):
        features.add_history_counts(spark, make_runners_df(spark, []), output)
    with pytest.raises(DataError, match="missing columns surface"):
        features.add_distance_band_rate(
            spark, make_runners_df(spark, [make_runner()]).drop("surface"), output
        )
