"""Test stream recovery: interrupt each stream mid-batch, add more input files, then restart it."""

import pytest
from pyspark.errors import StreamingQueryException

from podium.plans import incremental
from podium.queries.sql import load_sql
from podium.sources import batches
from podium.sources.batches import read_batches
from podium.sources.tables import write_table
from podium.streaming import jobs
from tests.helpers import (
    CARD_SCHEMA,
    assert_same_rows,
    collect_column,
    connect_duckdb,
    make_feed_df,
    make_feed_line,
    make_prediction,
    make_predictions_df,
    make_result_file,
    make_runner,
    make_runners_df,
    make_df,
    random_feed_lines,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def append_to_landing(df, landing):
    df.coalesce(1).write.mode("append").parquet(str(landing))


def run_stream_failing_after_write(table_name, run_stream):
    """Run a stream and inject a failure right after it writes a batch to the given table."""

    def write_then_fail(df, location, **options):
        written_df = write_table(df, location, **options)
        if f"/output/{table_name}" in location:
            raise InterruptedError
        return written_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "write_table", write_then_fail)
        patch.setattr(incremental, "write_table", write_then_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_stream()


def test_each_distinct_file_is_ingested_exactly_once(spark, landing, output):
    def run_stream():
        return jobs.stream_result_files(spark, str(landing), output)

    first_file = make_result_file(
        [make_feed_line(horse_id="a"), make_feed_line(horse_id=" ")]
    )
    # The last file is synthetic and deliberately corrupted.
    for name, content in {
        "first": first_file,
        "twin": first_file,
        "broken": b"\x81,",
    }.items():
        (landing / name).write_bytes(content)
    run_stream_failing_after_write("records", run_stream)
    for name, content in {
        "again": first_file,
        "overlap": make_result_file([make_feed_line(horse_id="a")]),
    }.items():
        (landing / name).write_bytes(content)

    assert collect_column(run_stream(), "horse_id", "record_number") == ["a", "a", None]
    rejected_df = read_batches(spark, f"{output}/refused_files")
    assert collect_column(rejected_df, "status", "sha256") == ["bad_encoding"]


@pytest.mark.parametrize(
    ("job", "table", "stop_after"),
    [
        (jobs.stream_model_ready, "model_ready", "ledger"),
        (jobs.stream_history_state, "history_state", "history_state"),
    ],
)
def test_feed_streams_match_full_batch_conversion(
    spark, landing, output, job, table, stop_after
):
    lines = random_feed_lines(240, seed=7)
    append_to_landing(make_feed_df(spark, lines[::2]), landing)
    run_stream_failing_after_write(stop_after, lambda: job(spark, str(landing), output))
    append_to_landing(make_feed_df(spark, lines[1::2]), landing)

    connection = connect_duckdb(race_results=make_feed_df(spark, lines))
    assert_same_rows(
        job(spark, str(landing), output).collect(),
        connection.sql(load_sql(table)).fetchall(),
    )


def test_each_runner_is_scored_exactly_once(spark, tiny_data, landing, output):
    entries = [
        {**make_prediction(horse, 0), "field_size": 8, "horse_number": 1}
        for horse in "ab"
    ]
    cards_df = make_df(spark, entries, CARD_SCHEMA)

    def run_stream():
        return jobs.stream_scores(
            spark, str(landing), cards_df, f"{tiny_data}/saved_models.parquet", output
        )

    append_to_landing(
        make_runners_df(spark, [make_runner(horse="a"), make_runner(horse="no card")]),
        landing,
    )
    run_stream_failing_after_write("predictions", run_stream)
    append_to_landing(make_runners_df(spark, [make_runner(horse="b")]), landing)

    assert collect_column(run_stream(), "horse_id", "horse_id") == ["a", "b"]
    assert collect_column(
        read_batches(spark, f"{output}/quarantine"), "fault", "horse_id"
    ) == ["no_card"]


def test_daily_metrics_include_late_data_and_ignore_duplicates(spark, landing, output):
    def run_stream():
        return jobs.stream_daily_metrics(spark, str(landing), output)

    true_positive = make_prediction("a", 0.9)
    append_to_landing(
        make_predictions_df(
            spark, [true_positive, true_positive, make_prediction("a", 0.5, on=900)]
        ),
        landing,
    )
    run_stream_failing_after_write("daily_metrics", run_stream)
    append_to_landing(
        make_predictions_df(
            spark, [true_positive, make_prediction("late", 0.6, finish_position=4)]
        ),
        landing,
    )

    daily_metrics = [row[1:] for row in sorted(run_stream().collect())]
    assert daily_metrics == [
        (2, 0, 1, 0, 1, 0.5, 0.5, 1, 2 / 3),
        (1, 0, 0, 1, 0, 0, 0, 0, 0),
    ]
