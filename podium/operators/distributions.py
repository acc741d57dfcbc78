"""Compute exact statistics for many columns in a single scan.

Spark's exact `median` collects all distinct values of a column in one task. This module instead
aggregates the table to value counts, then uses running totals over those counts to derive the
median, quantiles and category indexes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when, zeroifnull

from podium.operators.ordering import with_running_totals

VALUE_COLUMNS = ["feature", "number", "category"]


def count_values(
    rows: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the rows for each distinct `number` or `category` per `feature`, including nulls."""
    stack_args = [f"'{name}', double(`{name}`), string(NULL)" for name in numeric_cols]
    stack_args += [
        f"'{name}', double(NULL), string(`{name}`)" for name in categorical_cols
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({', '.join(VALUE_COLUMNS)})"
    return (
        rows.selectExpr(*group_cols, stack_expr)
        .groupBy(*group_cols, *VALUE_COLUMNS)
        .count()
    )


def rank_values(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add running totals over each feature's values in ascending order, ignoring nulls.

    The totals are the row count (`rows`), distinct count (`values`) and numeric sum (`sum`).
    """
    measures = {
        "rows": when(is_value(), col("count")).otherwise(0),
        "values": is_value().cast("bigint"),
        "sum": col("number") * col("count"),
    }
    return with_running_totals(
        counts, [*group_cols, "feature"], ["number", "category"], measures
    )


def is_value() -> Column:
    return col("number").isNotNull() | col("category").isNotNull()


def count_rows_where(condition: Column) -> Column:
    """Aggregate value counts into the number of source rows that satisfy `condition`."""
    return zeroifnull(F.sum(when(condition, col("count"))))


def mean() -> Column:
    """Aggregate `rank_values` output into the mean of the numeric values."""
    return try_divide(F.max("sum_total"), F.max("rows_total"))


def median() -> Column:
    """Aggregate `rank_values` output into the median, averaging the middle two for even counts."""
    first = col("rows_before")
    last = col("rows_before") + col("count")
    return avg(when(col("rows_total").between(2 * first, 2 * last), col("number")))


def feature_kind(categorical_cols: Sequence[str]) -> Column:
    return when(col("feature").isin(*categorical_cols), "categorical").otherwise(
        "numeric"
    )
