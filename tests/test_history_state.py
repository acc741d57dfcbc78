from pathlib import Path

from podium.plans import incremental
from podium.queries.sql import load_sql
from podium.streaming.landing import TriggerConfig, replay_table
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_feed_df,
    make_feed_line,
    add_ingest_metadata,
)


def test_history_state_is_rebuilt_only_for_late_or_retracted_runs(
    spark, output, monkeypatch
):
    original_rebuild = incremental._rebuilt_records
    rebuilt_keys = []

    def rebuild_spy(ledger, slots, keys):
        rebuilt_keys.extend(keys.collect())
        return original_rebuild(ledger, slots, keys)

    in_order_lines = [
        make_feed_line(day, horse_id="steady", finish_position=day + 1)
        for day in range(6)
    ]
    duplicate_line = make_feed_line(1, horse_id="gone", jockey_id="gone")
    first_batch = [
        *in_order_lines[:4],
        duplicate_line,
        make_feed_line(3, horse_id="late"),
        make_feed_line(3, horse_id="day", race_number=2),
    ]
    second_batch = [
        *in_order_lines[4:],
        make_feed_line(6, horse_id="steady", horse_weight=0),
        duplicate_line,
    ]
    second_batch += [
        make_feed_line(day, horse_id=name, finish_position=9)
        for day, name in [(2, "late"), (3, "day")]
    ]
    lines = add_ingest_metadata(first_batch + second_batch)
    ledger = incremental.Ledger(spark, output)
    monkeypatch.setattr(incremental, "_rebuilt_records", rebuild_spy)
    for batch in (lines[: len(first_batch)], lines[len(first_batch) :]):
        ledger.record(make_feed_df(spark, batch))
        incremental.update_history_state(ledger)

    expected = connect_duckdb(race_results=make_feed_df(spark, lines)).sql(
        load_sql("history_state")
    )
    state_df = incremental.history_state_table(spark, output).read()
    assert_same_rows(state_df.collect(), expected.fetchall())
    horse_keys = [("horse", name) for name in ("day", "gone", "late")]
    assert sorted(rebuilt_keys) == [*horse_keys, ("jockey", "gone")]


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path, output):
    spark.range(60, numPartitions=6).write.parquet(output)
    original_files = sorted(Path(output).iterdir())
    batches = []
    landing_path, files_per_batch = replay_table(spark, output)
    trigger_config = TriggerConfig(files_per_batch)
    stream_df = trigger_config.read(spark, landing_path, "id bigint")
    trigger_config.run(
        stream_df,
        f"{tmp_path}/progress",
        lambda batch_df, _: batches.append(batch_df.collect()),
    )

    assert landing_path == output and sorted(Path(output).iterdir()) == original_files
    assert [len(batch) for batch in batches] == [20, 20, 20]
    assert sorted(row.id for batch in batches for row in batch) == list(range(60))
