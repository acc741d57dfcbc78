from podium.plans import incremental
from tests.helpers import (
    FIRST_DAY,
    make_feed_df,
    make_feed_line,
    add_ingest_metadata,
    plan_nodes,
)


def test_rate_only_updates_bypass_runner_key_join(spark, output):
    lines = add_ingest_metadata(
        [make_feed_line(8, horse_id="a"), make_feed_line(0, horse_id="b")]
    )
    ledger = incremental.Ledger(spark, output)
    ledger.record(make_feed_df(spark, lines[:1]))
    incremental.update_model_ready(ledger)
    ledger.record(make_feed_df(spark, lines[1:]))

    table = incremental.model_ready_table(spark, output)
    changed_runs = ledger.changed_runs(after=1)
    changes_df = incremental._model_ready_changes(
        ledger, table, changed_runs, FIRST_DAY
    )

    assert plan_nodes(changes_df).count("Union") == 1
    actual = changes_df.select("horse_id", "jockey_top3_rate", "change").collect()
    assert sorted(actual) == [("a", 1, "updated"), ("b", None, "inserted")]
