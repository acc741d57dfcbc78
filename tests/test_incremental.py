import random
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from podium.operators import history
from podium.plans import incremental
from podium.queries import feed, table
from podium.queries.sql import load_sql
from podium.schema import FEED_FIELDS
from podium.sources import tables
from podium.sources.batches import KeyedTable
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_feed_df,
    make_feed_line,
    add_ingest_metadata,
    random_feed_lines,
)


def run_reference_sql(lines, name):
    connection = connect_duckdb(race_results=lines)
    return connection.sql(load_sql(name)).fetchall()


def changes(refreshed):
    return {
        (row.horse_id, row.race_date.day): row.change for row in refreshed.collect()
    }


def test_a_refresh_touches_only_what_the_new_lines_change(spark, output):
    old = [
        make_feed_line(0, horse_id="a", jockey_id="x"),
        make_feed_line(8, horse_id="a", jockey_id="y"),
        make_feed_line(8, horse_id="b", jockey_id="x"),
        make_feed_line(8, horse_id="c", jockey_id="z"),
        make_feed_line(0, horse_id="d", jockey_id="w"),
        make_feed_line(8, horse_id="d", jockey_id="w"),
    ]
    late = [
        make_feed_line(4, horse_id="a", jockey_id="x", finish_position=9),
        make_feed_line(0, horse_id="d", jockey_id="v"),
    ]
    lines = add_ingest_metadata([*old, *late])
    incremental.refresh_model_ready(spark, make_feed_df(spark, lines[:6]), output)

    refreshed = changes(
        incremental.refresh_model_ready(spark, make_feed_df(spark, lines[3:]), output)
    )

    assert refreshed == {
        ("a", 1): "unchanged",
        ("a", 5): "inserted",
        ("a", 9): "updated",
        ("b", 9): "updated",
        ("c", 9): "unchanged",
        ("d", 1): "deleted",
        ("d", 9): "updated",
    }
    repeated = incremental.refresh_model_ready(
        spark, make_feed_df(spark, lines), output
    )
    assert set(changes(repeated).values()) == {"unchanged"}
    assert_same_rows(
        repeated.drop("change").collect(),
        run_reference_sql(make_feed_df(spark, lines), "model_ready"),
    )


def test_a_batch_rebuilds_its_own_horses_and_tallies_its_own_runs(
    spark, output, monkeypatch
):
    old = [
        make_feed_line(on, horse_id=horse, owner_name=horse)
        for horse in "abc"
        for on in (0, 8, 16)
    ]
    lines = add_ingest_metadata(
        [
            *old,
            make_feed_line(4, horse_id="a", finish_position=9),
            make_feed_line(8, horse_id="b"),
        ]
    )
    incremental.refresh_model_ready(spark, make_feed_df(spark, lines[:9]), output)
    seen = {}

    def watch(step, runs, *more):
        seen[step.__name__] = sorted(row.horse_id for row in runs.collect())
        return step(runs, *more)

    for step in (history.with_horse_history, history.jockey_tallies):
        monkeypatch.setattr(history, step.__name__, partial(watch, step))
    refreshed = incremental.refresh_model_ready(
        spark, make_feed_df(spark, lines[9:]), output
    )

    assert seen == {"with_horse_history": list("aaaabb"), "jockey_tallies": list("ab")}
    assert changes(refreshed)["c", 17] == "updated"
    current = refreshed.filter("change != 'deleted'").drop("change")
    assert_same_rows(
        current.collect(), run_reference_sql(make_feed_df(spark, lines), "model_ready")
    )
    rejected = incremental.quarantine_table(spark, output).read()
    assert sorted(
        rejected.select("source_row", "verdict", "raw.owner_name").collect()
    ) == [
        (5, "duplicate_runner", "b"),
        (11, "duplicate_runner", ""),
    ]


def test_tables_catch_up_on_batches_that_a_stop_left_unapplied(
    spark, output, monkeypatch
):
    monkeypatch.setattr(incremental, "KeyedTable", partial(KeyedTable, compact_every=2))
    monkeypatch.setattr(tables, "DATE_PARTITION_ROWS", 151)
    lines = random_feed_lines(400, seed=6)
    random.Random(0).shuffle(lines)
    only_run = [
        make_feed_line(horse_id="once", jockey_id="once", source_row=row)
        for row in (1001, 1002)
    ]
    batches = [
        [],
        [*lines[:150], only_run[0]],
        lines[150:300],
        [*lines[300:], only_run[1]],
    ]
    ledger = incremental.Ledger(spark, output)

    for number, batch in enumerate(batches):
        ledger.record(make_feed_df(spark, batch))
        if number != 2:
            incremental.update_model_ready(ledger)
            incremental.update_history_state(ledger)
            incremental.update_quarantine(ledger)

    assert any(
        "/snapshots/" in f and "race_date=" in f
        for f in ledger.table.stored().inputFiles()
    )
    everything = make_feed_df(spark, sum(batches, []))
    stored = incremental.model_ready_table(spark, output).read().drop("change")
    assert_same_rows(stored.collect(), run_reference_sql(everything, "model_ready"))
    records = incremental.history_state_table(spark, output).read()
    assert_same_rows(records.collect(), run_reference_sql(everything, "history_state"))
    quarantine = incremental.quarantine_table(spark, output).read()
    assert_same_rows(
        quarantine.select("source_row", "race_id", "horse_id", "verdict").collect(),
        [
            row
            for row in run_reference_sql(everything, "triage_results")
            if row[-1] != "accepted"
        ],
    )


def test_the_monthly_refresh_equals_two_full_conversions(spark, small_data):
    lines = table(spark, small_data, "race_results")
    (latest,) = lines.agg(F.max("received_at")).first()
    older = lines.filter(col("received_at") <= str(latest - timedelta(days=30)))
    old, new = (
        {(row[0], row[2]): row for row in run_reference_sql(part, "model_ready")}
        for part in (older, lines)
    )
    expected = [(*old[key], "deleted") for key in old.keys() - new.keys()]
    expected += [(*new[key], "inserted") for key in new.keys() - old.keys()]
    expected += [
        (*new[key], "unchanged" if new[key] == old[key] else "updated")
        for key in new.keys() & old.keys()
    ]
    assert_same_rows(feed.refresh_model_ready(spark, small_data).collect(), expected)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_the_latest_delivery_wins_however_batches_arrive(spark, output, order):
    early = datetime(2021, 1, 1)
    late = datetime(2021, 2, 1)
    batches = [
        [
            make_feed_line(source_row=9, received_at=early, horse_id="amended"),
            make_feed_line(source_row=2, received_at=late, horse_id="tied"),
            make_feed_line(source_row=5, horse_id=""),
        ],
        [
            make_feed_line(
                source_row=1,
                received_at=late,
                horse_id="amended",
                horse_weight="",
                race_status_code=3,
            ),
            make_feed_line(source_row=3, received_at=late, horse_id="tied"),
        ],
    ]
    for batch in order:
        current = incremental.merge_deliveries(
            spark, make_feed_df(spark, batches[batch]), output
        )
    winners = current.select("horse_id", "source_row", "horse_weight", "valid_result")
    assert sorted(winners.collect()) == [
        ("amended", 1, None, False),
        ("tied", 3, 480, True),
    ]
    assert tuple(current.select("raw.*").columns) == FEED_FIELDS
    unusable = KeyedTable(spark, f"{output}/unusable_lines", ["source_row"]).read()
    assert unusable.select("source_row", "verdict").collect() == [
        (5, "missing_identifier")
    ]
