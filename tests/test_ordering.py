import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from podium.operators.ordering import (
    top_n_per_group,
    number_rows_by_group_size,
    with_position,
    with_running_totals,
)
from podium.session import local_table
from tests.helpers import assert_same_rows


@pytest.fixture
def skewed(spark, many_ranges):
    """Return a skewed DataFrame with half its rows on one key, many null keys and many tied scores."""
    choice = random.Random(1).choice
    groups = ["hot"] * 30 + [None] * 10 + [f"g{number}" for number in range(20)]
    rows = [
        (choice(groups), choice([0.1, 0.5, 0.5, 0.5, None]), n, choice([1, 5, None]))
        for n in range(900)
    ]
    return local_table(spark, rows, "team string, score double, id int, amount int")


@pytest.mark.parametrize("group", [["team"], []])
def test_range_partitioned_running_totals_match_plain_window(skewed, group):
    order_by = [desc("score"), asc("id")]
    window = Window.partitionBy(*group)
    preceding_sum = F.sum("amount").over(
        window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*", zeroifnull(preceding_sum), F.sum("amount").over(window)
    )
    totals_df = with_running_totals(skewed, group, order_by, {"amount": col("amount")})
    assert_same_rows(totals_df.collect(), expected_df.collect())


@pytest.mark.parametrize(
    "group, window_rows", [(["team"], 100), (["team"], 1), ([], 100)]
)
def test_splitting_groups_preserves_row_numbers(skewed, group, window_rows):
    order_by = [asc_nulls_last("score"), desc("id")]
    split_df = with_position(skewed, group, order_by, "position", window_rows)
    assert_same_rows(
        split_df.collect(), with_position(skewed, group, order_by, "position").collect()
    )


def test_only_large_groups_are_range_partitioned_and_ties_leave_no_gaps(skewed):
    small_df, large_df = number_rows_by_group_size(
        skewed, ["team"], ["score"], "position", window_rows=100
    )
    positions_by_team = (
        large_df.groupBy("team").agg(sort_array(collect_list("position"))).collect()
    )
    assert {team for team, _ in positions_by_team} == {"hot", None}
    assert all(
        positions == list(range(1, len(positions) + 1))
        for _, positions in positions_by_team
    )
    assert small_df.count() + large_df.count() == skewed.count()


def test_hot_key_is_numbered_across_multiple_partitions(skewed):
    numbered_df = with_position(skewed, ["team"], ["id"], "position", window_rows=100)
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.team == "hot"}) > 2


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(0, 100, 1, 4).withColumn("team", col("id") % 2)
    top_df = top_n_per_group(df, ["team"], [desc("id")], 2, "position")
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]
    assert sorted(top_df.collect()) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
