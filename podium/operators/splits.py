"""Time-based splits: the fixed train/test split and expanding-window folds.

Split boundaries are based on race days, not row counts. Only distinct dates are collected, so each
side of a split is a simple date filter that is pushed down to the table scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from podium.errors import DataError, PodiumError
from podium.functions.racing import is_top3_finish, target
from podium.operators.validation import raise_if_errors
from podium.session import local_table

TRAIN_RATIO = 0.75
FOLD_COUNT = 5
MIN_TRAIN_ROWS = 10
FIXED_SPLIT = 0

FOLD_COLUMNS = [
    "fold",
    "train_start_date",
    "train_end_date",
    "validation_start_date",
    "validation_end_date",
    "train_rows",
    "validation_rows",
    "train_races",
    "validation_races",
    "validation_positive_rate",
]


@dataclass(frozen=True)
class Fold:
    """A fold that trains through `train_end` and validates on later dates through `validation_end`.

    Fold 0 is the fixed split; its validation set is the test period.
    """

    number: int
    train_end: date
    validation_end: date

    def trains_on(self) -> Column:
        return col("race_date") <= lit(self.train_end)


@dataclass(frozen=True)
class ValidatedFolds:
    """Folds that passed `validate_folds`, with statistics by fold number and as a DataFrame."""

    folds: Sequence[Fold]
    descriptions: Mapping[int, Row]
    table: DataFrame


def race_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct race dates. Safe to collect, with at most one row per day."""
    return sorted(
        day for (day,) in df.select("race_date").dropna().distinct().collect()
    )


def fixed_split(days: Sequence[date], train_ratio: float = TRAIN_RATIO) -> Fold:
    """Assign the earliest `train_ratio` of race days to training, with at least one per side."""
    if not 0 < train_ratio < 1:
        raise PodiumError("the training ratio must lie strictly between 0 and 1")
    if len(days) < 2:
        raise DataError("a split by time needs at least two race days")
    train_days = days[:-1][: int(len(days) * train_ratio) or 1]
    return Fold(FIXED_SPLIT, train_days[-1], days[-1])


def training_days(days: Sequence[date], split: Fold) -> list[date]:
    return [day for day in days if day <= split.train_end]


def expanding_folds(days: Sequence[date], fold_count: int = FOLD_COUNT) -> list[Fold]:
    """Split the race days into `fold_count` + 1 blocks; fold i validates on block i + 1."""
    if fold_count < 2:
        raise PodiumError("cross-validation needs at least two folds")
    if len(days) <= fold_count:
        raise DataError(f"{fold_count} folds need at least {fold_count + 1} race days")
    end_dates = _block_end_dates(days, fold_count + 1)
    return [
        Fold(number, end_dates[number - 1], end_dates[number])
        for number in range(1, fold_count + 1)
    ]


def with_split(df: DataFrame, split: Fold) -> DataFrame:
    """Add the `target` column and a `split` column containing 'train' or 'test'."""
    return df.withColumns({"target": target(), "split": split_label(split.trains_on())})


def split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def explode_by_fold(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Emit each row once per fold that uses it, adding `fold` and `is_train` columns."""
    fold_structs = [
        struct(
            lit(fold.number).alias("fold"),
            fold.trains_on().alias("is_train"),
            (col("race_date") <= lit(fold.validation_end)).alias("is_used"),
        )
        for fold in folds
    ]
    in_range_df = df.filter(
        col("race_date") <= lit(max(fold.validation_end for fold in folds))
    )
    return (
        in_range_df.select("*", inline(array(*fold_structs)))
        .filter("is_used")
        .drop("is_used")
    )


def describe_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Summarize the training and validation sets of each fold.

    Reports date ranges, row and race counts, positive rates and the number of races in both sets.
    """
    subset_filters = {"train": col("is_train"), "validation": ~col("is_train")}
    race_aggs, fold_aggs = [], []
    for subset, in_subset in subset_filters.items():
        race_date = when(in_subset, col("race_date"))
        race_aggs += [
            F.min(race_date).alias(f"{subset}_start_date"),
            F.max(race_date).alias(f"{subset}_end_date"),
            count_if(in_subset).alias(f"{subset}_rows"),
            count_if(in_subset & is_top3_finish()).alias(f"{subset}_positives"),
        ]
        row_count = F.sum(f"{subset}_rows")
        positives = F.sum(f"{subset}_positives")
        fold_aggs += [
            F.min(f"{subset}_start_date").alias(f"{subset}_start_date"),
            F.max(f"{subset}_end_date").alias(f"{subset}_end_date"),
            row_count.alias(f"{subset}_rows"),
            positives.alias(f"{subset}_positives"),
            count(f"{subset}_start_date").alias(f"{subset}_races"),
            try_divide(positives, row_count).alias(f"{subset}_positive_rate"),
        ]
    in_both_subsets = least("train_rows", "validation_rows") > 0
    return (
        explode_by_fold(df.select("race_id", "race_date", "finish_position"), folds)
        .groupBy("fold", "race_id")
        .agg(*race_aggs)
        .groupBy("fold")
        .agg(*fold_aggs, count_if(in_both_subsets).alias("race_id_overlap"))
        .withColumn("in_order", col("train_end_date") < col("validation_start_date"))
    )


def summarize_fixed_split(stats_df: DataFrame) -> DataFrame:
    """Select the fixed split from `describe_folds` output, renaming `validation_*` to `test_*`."""
    renamed_df = stats_df.filter(col("fold") == FIXED_SPLIT).toDF(
        *[name.replace("validation_", "test_") for name in stats_df.columns]
    )
    return renamed_df.select(
        "train_start_date",
        "train_end_date",
        "test_start_date",
        "test_end_date",
        "train_rows",
        "test_rows",
        "train_races",
        "test_races",
        "train_positive_rate",
        "test_positive_rate",
        "race_id_overlap",
        col("in_order").alias("train_before_test"),
    )


def validate_folds(
    df: DataFrame, folds: Sequence[Fold], holdout: Fold | None = None
) -> ValidatedFolds:
    """Compute fold statistics and raise if any fold leaks data or is unusable for training.

    No fold may overlap the test period of `holdout`. The holdout split is validated too, so no
    race can appear in both the folds and the test period.
    """
    stats_df = describe_folds(df, [*folds, holdout] if holdout else folds)
    stats_by_fold = {row.fold: row for row in stats_df.collect()}
    for number, row in sorted(stats_by_fold.items()):
        error_conditions = {
            "training dates do not precede the others": not row.in_order,
            f"{row.race_id_overlap} races lie on both sides": row.race_id_overlap,
            "the training rows have only one class": row.train_positive_rate in (0, 1),
        }
        if number == FIXED_SPLIT:
            fold_name = "the fixed split"
            error_conditions[f"fewer than {MIN_TRAIN_ROWS} training rows"] = (
                row.train_rows < MIN_TRAIN_ROWS
            )
        else:
            fold_name = f"fold {number}"
            is_single_class = row.validation_positive_rate in (0, 1)
            overlaps_test = holdout and row.validation_end_date > holdout.train_end
            error_conditions["the validation rows have only one class"] = (
                is_single_class
            )
            error_conditions["it reaches the fixed test period"] = overlaps_test
        raise_if_errors(
            fold_name,
            [message for message, failed in error_conditions.items() if failed],
        )
    validated_stats = {fold.number: stats_by_fold[fold.number] for fold in folds}
    return ValidatedFolds(
        folds,
        validated_stats,
        local_table(df.sparkSession, validated_stats.values(), stats_df.schema),
    )


def build_validated_fixed_split(
    df: DataFrame, train_ratio: float = TRAIN_RATIO
) -> ValidatedFolds:
    return validate_folds(df, [fixed_split(race_days(df), train_ratio)])


def build_validated_expanding_folds(
    df: DataFrame, fold_count: int = FOLD_COUNT, train_ratio: float | None = None
) -> ValidatedFolds:
    """Build validated folds over all race days, or the training period if `train_ratio` is set."""
    days = race_days(df)
    if train_ratio is None:
        return validate_folds(df, expanding_folds(days, fold_count))
    holdout = fixed_split(days, train_ratio)
    return validate_folds(
        df, expanding_folds(training_days(days, holdout), fold_count), holdout
    )


def majority_class(train_rows: int, train_positives: int) -> int:
    """Return the majority class of the training set, or 0 on a tie."""
    return int(2 * train_positives > train_rows)


def find_races_spanning_splits(
    df: DataFrame, train_ratio: float = TRAIN_RATIO, fold_count: int = FOLD_COUNT
) -> DataFrame:
    """Find races whose rows have inconsistent dates that span a fold or test boundary.

    The fold blocks of the training period are numbered from 1; the test period is the last block.
    """
    keyed_df = df.filter(col("race_id").isNotNull())
    days = race_days(keyed_df)
    if len(days) > 1:
        days = training_days(days, fixed_split(days, train_ratio))
    test_block = fold_count + 2
    end_dates = _block_end_dates(days, fold_count + 1) if days else []

    def assign_block(date_col: str) -> Column:
        block_cases = [
            when(col(date_col) <= lit(end), n)
            for n, end in enumerate(end_dates, start=1)
        ]
        return coalesce(*block_cases, lit(test_block))

    return (
        keyed_df.groupBy("race_id")
        .agg(
            count("*").alias("row_count"),
            F.min("race_date").alias("first_date"),
            F.max("race_date").alias("last_date"),
        )
        .withColumns(
            {
                "first_block": assign_block("first_date"),
                "last_block": assign_block("last_date"),
            }
        )
        .filter(col("first_block") < col("last_block"))
        .withColumn("reaches_test", col("last_block") == test_block)
    )


def _block_end_dates(days: Sequence[date], block_count: int) -> list[date]:
    """Return the end dates of `block_count` consecutive blocks. The first get any extra days."""
    block_size, remainder = divmod(len(days), block_count)
    return [
        days[block * block_size + min(block, remainder) - 1]
        for block in range(1, block_count + 1)
    ]
