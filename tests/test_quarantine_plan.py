from podium.operators import sieves
from podium.plans import conversion
from tests.helpers import make_feed_df, make_feed_line


def test_raw_fields_are_joined_only_for_rejected_rows(spark, output, monkeypatch):
    join_input_counts = []
    original_with_raw_fields = conversion.with_raw_fields

    def spy_with_raw_fields(df):
        join_input_counts.append(df.count())
        return original_with_raw_fields(df)

    monkeypatch.setattr(sieves, "FEW_ROWS", 0)
    monkeypatch.setattr(conversion, "with_raw_fields", spy_with_raw_fields)
    feed_df = make_feed_df(
        spark,
        [make_feed_line(horse_id=horse, owner_name="x") for horse in ("a", "", "b")],
    )
    quarantine_df = conversion.TriagedFeed.of(feed_df).quarantine(output)
    actual = quarantine_df.select("source_row", "verdict", "raw.owner_name").collect()
    assert (actual, join_input_counts) == ([(2, "missing_identifier", "x")], [1])
