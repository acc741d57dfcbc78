"""Tests for race views, explanations and reports. All drafts and service responses are synthetic."""

import time
from contextlib import nullcontext
from datetime import datetime

import pytest

from podium.errors import DataError, LocationError
from podium.operators import race_views
from podium.plans import publishing
from podium.queries import races
from podium.reporting import digests, explanations
from podium.reporting.published import published_metrics
from podium.schema import DRAFT_SCHEMA, FINAL_FEATURES
from podium.session import local_table
from tests.helpers import collect_column, make_prediction, make_predictions_df

RACE_ID = make_prediction("a", 0)["race_id"]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        make_prediction(
            "a", 0.5, gate_number=None, finish_position=4, horse_name="A|1\n2", age=None
        ),
        make_prediction(
            "b", 0.5, gate_number=2.9, finish_position=3, track_condition=None
        ),
        make_prediction(
            "c",
            0.8123,
            gate_number=7.0,
            finish_position=1,
            track_condition="重",
            age=4.0,
        ),
        make_prediction("d", 0.1, finish_position=2),
        make_prediction("e", 0.1, finish_position=9),
    ]
    return make_predictions_df(spark, [*rows, *rows[:2]])


def create_drafts_df(spark, drafts):
    rows = [
        (draft_id, race_id, datetime(2021, 1, day), "any", text)
        for draft_id, race_id, day, text in drafts
    ]
    return local_table(spark, rows, DRAFT_SCHEMA)


def test_ranking_breaks_ties_by_gate_then_horse_id(scored):
    ranked_df = race_views.get_race_ranking(scored, RACE_ID).select(
        "horse_id", "race_rank", "predicted_target"
    )
    assert ranked_df.collect() == [
        ("c", 1, 1),
        ("b", 2, 0),
        ("a", 3, 0),
        ("d", 4, 0),
        ("e", 5, 0),
    ]
    with pytest.raises(DataError, match="no predictions"):
        race_views.get_race_ranking(scored, RACE_ID.lower())


def test_probability_at_threshold_is_rated_high_but_predicted_negative(scored):
    misclassified_df = race_views.list_misclassifications(scored).select(
        "horse_id", "miss_kind", "list_position"
    )
    assert sorted(misclassified_df.collect()) == [
        ("a", "high_but_missed", 1),
        ("d", "low_but_placed", 1),
    ]
    assert race_views.count_misclassifications(scored).collect() == [(RACE_ID, 5, 2, 0)]


def test_top_runner_profiles_skip_nulls_and_preserve_condition_order(scored):
    (profile,) = race_views.profile_top_runners(scored).collect()
    assert (profile.leader_count, profile.mean_age, profile.track_conditions) == (
        3,
        2.5,
        "重・良",
    )


def test_race_index_sorts_by_race_number_with_unknowns_last(spark):
    rows = [make_prediction("a", 0.1, race_id=race) for race in ("x_10", "y_02", "a")]
    rows += [
        make_prediction("0", 0.1, race_id="a", race_class_name=None),
        make_prediction("a", 0.1, racecourse=None),
    ]
    rows += [
        make_prediction(
            "0", 0.1, race_id="x_10", race_class_name="other", gate_number=None
        )
    ]
    assert collect_column(
        race_views.race_index(make_predictions_df(spark, rows)),
        "label",
        "list_position",
    ) == [
        "2020-01-01｜東京｜2R｜未勝利",
        "2020-01-01｜東京｜10R｜未勝利",
        "2020-01-01｜東京｜不明R｜不明",
    ]


def test_prompt_lists_only_top_eight_runners(spark):
    rows = [
        make_prediction(f"{n:02d}", n / 10, distance_m=1600.0, finish_position=11 - n)
        for n in range(10)
    ]
    (request,) = explanations.build_prompts(make_predictions_df(spark, rows)).collect()
    lines = request.runner_lines.split("\n")
    assert (request.listed_runners, len(lines)) == (8, 8)
    assert lines[0] == "- 馬番1 馬09: 推定確率90.0%、実際の着順2着"
    for expected in (
        request.runner_lines,
        "1600m",
        "ROC-AUC 1.000",
        "F1 0.667",
        *FINAL_FEATURES.names,
    ):
        assert expected in request.prompt
    assert "馬01" not in request.prompt


def test_screening_scans_full_text_without_normalisation(spark):
    texts = [
        None,
        "\u3000\n",
        "あ" * 50_000 + "本命の馬券、本命",
        "# オッズ",
        "ｵｯｽﾞと馬 券",
    ]
    screened_df = explanations.screen_drafts(
        create_drafts_df(spark, [(n, "r", 1, text) for n, text in enumerate(texts)])
    )
    assert [row[2:] for row in sorted(screened_df.collect())] == [
        ("failed", []),
        ("empty", []),
        ("blocked", ["馬券", "本命"]),
        ("blocked", ["オッズ"]),
        ("accepted", []),
    ]


def test_merge_keeps_latest_draft_even_if_unusable(spark, output):
    predictions_df = make_predictions_df(
        spark, [make_prediction("a", 0.1, race_id=race) for race in "pqrs"]
    )
    newer_batch = [
        (1, "p", 9, "\u3000# 題\r\n 一 # 二\r\r三\xa0\n#"),
        (3, "q", 5, "賭け"),
        (4, "r", 1, "# 題"),
    ]
    older_batch = [(7, "p", 1, "古い"), (2, "q", 5, "良い"), (9, "unknown", 1, "他")]
    for batch in (newer_batch, older_batch, older_batch):
        current_df = publishing.merge_drafts(
            spark, predictions_df, create_drafts_df(spark, batch), output
        )
    assert sorted(current_df.collect()) == [
        ("p", 1, "service", "一 # 二\n\n三"),
        ("q", 3, "local", None),
        ("r", 4, "service", ""),
        ("s", None, "local", None),
    ]


def test_report_contains_predictions_misclassifications_and_overall_metrics(
    spark, scored, output, monkeypatch
):
    monkeypatch.setattr(digests, "PAGE_LINES", 2)
    drafts_df = create_drafts_df(spark, [(1, RACE_ID, 1, "# 題\n本文{x}")])
    (row,) = publishing.write_reports(spark, scored, output, drafts=drafts_df).collect()
    assert row.prediction_table.split("\n") == [
        "| 7 | 馬c | 81.2% | 1 | 1 | 1 |",
        "| 2 | 馬b | 50.0% | 0 | 3 | 1 |",
        "| 不明 | A\\|1 2 | 50.0% | 0 | 4 | 0 |",
        "| 1 | 馬d | 10.0% | 0 | 2 | 1 |",
        "| 1 | 馬e | 10.0% | 0 | 9 | 0 |",
    ]
    metric_lines = [
        "| 行数 | 5 |",
        "| 入力の欠損セル数 | 3 |",
        "| Recall | 0.333 |",
        "| ROC-AUC | 0.667 |",
    ]
    for expected in (
        row.prediction_table,
        "2020-01-01",
        "- A\\|1 2（",
        "- 馬d（",
        "本文{x}",
        *metric_lines,
    ):
        assert expected in row.report
    assert (
        publishing.fetch_report(spark, output, f"race_analysis_{RACE_ID}.md")
        == row.report
    )
    with pytest.raises(DataError, match="no report"):
        publishing.fetch_report(spark, output, "absent.md")


def test_unusable_responses_fall_back_and_are_retried(spark, output):
    responses = {
        "good": "## 題\n説明",
        "blank": " ",
        "tip": "おすすめ",
        "bare": "## 概要",
    }
    rows = [
        make_prediction("a", 0.1, race_id=race, horse_name=f"<{race}>")
        for race in (*responses, "down")
    ]

    def explain(respond):
        service = respond and (lambda: nullcontext(respond))
        explanations_df = publishing.explain_races(
            spark, make_predictions_df(spark, rows), output, service=service
        )
        return {
            row.race_id: (row.service_verdict, row.explanation[:6])
            for row in explanations_df.collect()
        }

    assert set(explain(None).values()) == {("not_asked", "### 1.")}
    assert explain(
        lambda prompt: responses[prompt.partition("<")[2].partition(">")[0]]
    ) == {
        "good": ("accepted", "説明"),
        "blank": ("empty", "### 1."),
        "bare": ("empty", "### 1."),
        "tip": ("blocked", "### 1."),
        "down": ("failed", "### 1."),
    }
    retried = explain(lambda prompt: "再試行")
    assert (retried["good"], retried["down"]) == (
        ("accepted", "説明"),
        ("accepted", "再試行"),
    )
    assert retried["bare"] == ("accepted", "再試行")


def test_responses_are_stored_in_batches_and_slow_request_times_out(spark, output):
    def respond(prompt):
        time.sleep(3 * ("<0>" in prompt))
        return "説明"

    rows = [
        make_prediction("a", 0.1, race_id=str(n), horse_name=f"<{n}>") for n in range(4)
    ]
    options = {
        "service": lambda: nullcontext(respond),
        "timeout": 1,
        "requests_per_batch": 2,
    }
    explanations_df = publishing.explain_races(
        spark, make_predictions_df(spark, rows), output, **options
    )
    assert (
        collect_column(explanations_df, "service_verdict", "race_id")
        == ["failed"] + ["accepted"] * 3
    )
    assert publishing.current_drafts_table(spark, output).last_batch == 2


def test_threshold_determines_misclassifications(spark, output):
    predictions_df = make_predictions_df(
        spark,
        [make_prediction("a", 0.4, finish_position=9), make_prediction("b", 0.35)],
    )
    default_row, low_threshold_row = (
        explanations.build_local_explanations(predictions_df, t).first()
        for t in (0.5, 0.3)
    )
    assert "馬b" in default_row.miss_review and "馬a" not in default_row.miss_review
    assert (
        "馬a" in low_threshold_row.miss_review
        and "馬b" not in low_threshold_row.miss_review
    )
    (report_row,) = publishing.write_reports(
        spark, predictions_df, output, threshold=0.3
    ).collect()
    assert "推定確率30%以上" in report_row.report


def test_every_stored_race_has_explanation_report_and_request(spark, small_data):
    counts = {
        row.race_id: row for row in races.race_miss_counts(spark, small_data).collect()
    }
    local_explanations, reports, requests = (
        query(spark, small_data).collect()
        for query in (
            races.local_race_explanations,
            races.race_reports,
            races.explanation_requests,
        )
    )
    assert sorted(row[:4] for row in local_explanations) == sorted(counts.values())
    assert {row.explanation.count("### ") for row in local_explanations} == {5}
    assert not any(
        term in row.explanation
        for row in local_explanations
        for term in explanations.PROHIBITED_TERMS
    )
    runner_counts = {race_id: row.runner_count for race_id, row in counts.items()}
    assert {
        row.race_id: len(row.prediction_table.split("\n")) for row in reports
    } == runner_counts
    assert {row.race_id: row.listed_runners for row in requests} == {
        r: min(n, 8) for r, n in runner_counts.items()
    }


def test_publishing_reports_missing_files_columns_and_official_rows(
    spark, tmp_path, caplog
):
    fixed_path = tmp_path / "fixed.csv"
    summary_path = tmp_path / "summary.csv"
    fixed_path.write_text(
        "model,experiment,version,accuracy,precision,recall,f1,roc_auc\r\n"
        "m,e,Experimental,1,1,1,1,\r\n"
    )
    with pytest.raises(LocationError):
        published_metrics(spark, str(fixed_path), str(summary_path))
    with pytest.raises(
        DataError, match="missing columns mean_value, metric, std_value"
    ):
        published_metrics(spark, str(fixed_path), str(fixed_path))
    summary_path.write_text("experiment,model,version,metric,mean_value,std_value\n")
    published_df = published_metrics(spark, str(fixed_path), str(summary_path)).filter(
        "metric = 'ROC-AUC'"
    )
    assert published_df.collect() == [("e", "m", "ROC-AUC", None, None, None, False)]
    assert "0 rows for the official model" in caplog.text
