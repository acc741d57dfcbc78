from podium.operators import sieves
from podium.plans import incremental
from tests.helpers import make_feed_df, make_feed_line


def test_merge_ranks_only_rows_with_duplicate_runner_keys(spark, output, monkeypatch):
    ranked_horse_ids = []
    original_newest_per_key = sieves.newest_per_key

    def spy_newest_per_key(df, *args):
        ranked_horse_ids.extend(row.horse_id for row in df.select("horse_id").collect())
        return original_newest_per_key(df, *args)

    monkeypatch.setattr(sieves, "FEW_ROWS", 0)
    monkeypatch.setattr(sieves, "newest_per_key", spy_newest_per_key)
    feed_df = make_feed_df(spark, [make_feed_line(horse_id=horse) for horse in "abca"])
    current_df = incremental.merge_deliveries(spark, feed_df, output).select(
        "horse_id", "source_row"
    )
    assert sorted(current_df.collect()) == [("a", 4), ("b", 2), ("c", 3)]
    assert ranked_horse_ids == ["a", "a"]
