import random

import pytest
from pyspark.sql.functions import col, lit, nullif

from podium.operators import sieves
from podium.operators.ordering import newest_per_key
from podium.plans import incremental
from podium.queries.sql import load_sql
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_feed_df,
    random_feed_lines,
)


@pytest.fixture(autouse=True)
def always_sifted(monkeypatch):
    monkeypatch.setattr(sieves, "FEW_ROWS", 0)


@pytest.fixture
def rows(spark):
    """Return a DataFrame where keys 0 to 9 and null occur twice and all other keys are unique."""
    return spark.range(1000).withColumn("key", nullif(col("id") % 989, lit(10)))


def test_only_rows_sharing_a_key_are_duplicate_candidates(rows):
    assert [df.count() for df in sieves.split_duplicate_candidates(rows, ["key"])] == [
        22,
        978,
    ]


@pytest.mark.parametrize("words", [1, sieves.SIEVE_WORDS])
def test_prefilter_hash_collisions_do_not_drop_rows(spark, rows, monkeypatch, words):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    latest_df = sieves.newest_in_place(rows, ["key"], ["id"])
    assert_same_rows(
        latest_df.collect(), newest_per_key(rows, ["key"], ["id"]).collect()
    )
    keys_df = spark.sql("SELECT explode(array(3, 500, NULL)) AS key")
    candidate_ids = {
        row.id for row in sieves.prefilter_by_keys(rows, keys_df, ["key"]).collect()
    }
    assert candidate_ids >= {3, 992, 500, 10, 999} and len(candidate_ids) < 50


def test_prefiltered_incremental_batches_match_full_conversion(
    spark, output, monkeypatch
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", 2)
    lines = random_feed_lines(300, seed=8)
    ledger = incremental.Ledger(spark, output)
    random.Random(1).shuffle(lines)
    for batch in (lines[:260], lines[260:]):
        refreshed_df = incremental.refresh_model_ready(
            spark, make_feed_df(spark, batch), output
        )
    incremental.update_history_state(ledger)

    connection = connect_duckdb(race_results=make_feed_df(spark, lines))
    tables = {
        "model_ready": refreshed_df.filter("change != 'deleted'").drop("change"),
        "history_state": incremental.history_state_table(spark, output).read(),
    }
    for name, actual_df in tables.items():
        assert_same_rows(actual_df.collect(), connection.sql(load_sql(name)).fetchall())
