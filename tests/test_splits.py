from datetime import timedelta

import numpy as np
import pytest

from podium.errors import DataError, PodiumError
from podium.operators import splits
from tests.helpers import FIRST_DAY, learnable_runners, make_runner, make_runners_df


def make_consecutive_dates(count):
    return [FIRST_DAY + timedelta(day) for day in range(count)]


@pytest.mark.parametrize(
    ("days", "ratio", "training_days"),
    [
        (2, 0.75, 1),
        (7, 0.75, 5),
        (8, 0.75, 6),
        (5, 0.01, 1),
        (5, 0.99, 4),
    ],
)
def test_fixed_split_applies_ratio_with_at_least_one_day_per_side(
    days, ratio, training_days
):
    split = splits.fixed_split(make_consecutive_dates(days), ratio)
    assert splits.training_days(
        make_consecutive_dates(days), split
    ) == make_consecutive_dates(training_days)


@pytest.mark.parametrize(("days", "folds"), [(6, 5), (23, 5), (178, 5), (10, 2)])
def test_folds_validate_on_consecutive_blocks_of_even_size(days, folds):
    end_dates = [
        block[-1] for block in np.array_split(make_consecutive_dates(days), folds + 1)
    ]
    actual_folds = splits.expanding_folds(make_consecutive_dates(days), folds)
    assert [(fold.train_end, fold.validation_end) for fold in actual_folds] == list(
        zip(end_dates, end_dates[1:])
    )


@pytest.mark.parametrize(
    "impossible",
    [
        lambda: splits.fixed_split(make_consecutive_dates(1)),
        lambda: splits.fixed_split(make_consecutive_dates(9), 0),
        lambda: splits.fixed_split(make_consecutive_dates(9), 1),
        lambda: splits.expanding_folds(make_consecutive_dates(5)),
        lambda: splits.expanding_folds(make_consecutive_dates(9), 1),
    ],
)
def test_rejects_invalid_split_arguments(impossible):
    with pytest.raises(PodiumError):
        impossible()


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        (
            [*learnable_runners(), make_runner(11, race_id=make_runner(0)["race_id"])],
            "1 races lie on both sides",
        ),
        (
            [make_runner(day, finish_position=day + 2) for day in range(8)],
            "fewer than 10 training rows",
        ),
        (
            [make_runner(day, finish_position=day // 15 * 8 + 1) for day in range(20)],
            "only one class",
        ),
    ],
)
def test_rejects_invalid_fixed_split(spark, rows, problem):
    with pytest.raises(DataError, match=problem):
        splits.build_validated_fixed_split(make_runners_df(spark, rows))


def test_fold_requires_both_classes_in_validation_set(spark):
    rows = [
        row
        for row in learnable_runners(days=6)
        if row["race_date"].day != 3 or row["finish_position"] > 3
    ]
    with pytest.raises(
        DataError, match="fold 2: the validation rows have only one class"
    ):
        splits.build_validated_expanding_folds(make_runners_df(spark, rows))


def test_rejects_folds_overlapping_test_period(spark):
    runners_df = make_runners_df(spark, learnable_runners())
    dates = make_consecutive_dates(12)
    with pytest.raises(DataError, match="fold 4: it reaches the fixed test period"):
        splits.validate_folds(
            runners_df, splits.expanding_folds(dates), splits.fixed_split(dates)
        )


def test_summary_reports_race_overlap_without_raising(spark):
    runners_df = make_runners_df(
        spark,
        [
            make_runner(0, race_id="both"),
            make_runner(1, race_id="both"),
            make_runner(1),
        ],
    )
    fold_stats_df = splits.describe_folds(
        runners_df, [splits.fixed_split(make_consecutive_dates(2))]
    )
    summary = splits.summarize_fixed_split(fold_stats_df).first()
    assert (summary.train_races, summary.test_races, summary.race_id_overlap) == (
        1,
        2,
        1,
    )


@pytest.mark.parametrize(
    ("days", "blocks"),
    [
        ([], []),
        ([0, 0], []),
        ([0, 1], [(1, 7)]),
        ([0, 1, 2, 3], [(1, 2), (3, 7)]),
    ],
)
def test_detects_leakage_with_few_dates(spark, days, blocks):
    runners_df = make_runners_df(
        spark,
        [make_runner(day, race_id=f"race {n // 2}") for n, day in enumerate(days)],
    )
    leaks_df = splits.find_races_spanning_splits(runners_df).select(
        "first_block", "last_block"
    )
    assert sorted(leaks_df.collect()) == blocks


def test_majority_class_is_zero_on_tie():
    assert [splits.majority_class(10, positives) for positives in (4, 5, 6)] == [
        0,
        0,
        1,
    ]
