"""Data quality checks that fail a job before it publishes or trains on an invalid table.

Each check runs a single aggregation over the table and reports all failures together.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, count_if, expr
from pyspark.sql.types import DateType, NumericType

from podium.errors import DataError
from podium.functions.racing import is_top3_finish
from podium.schema import IDENTITY_COLUMNS, MODEL_READY_COLUMNS, RUNNER_KEY, FeatureSet


def raise_if_errors(context: str, errors: Iterable[str]) -> None:
    if messages := list(errors):
        raise DataError(f"{context}: {'; '.join(messages)}")


def require_columns(rows: DataFrame, columns: Iterable[str], context: str) -> None:
    if missing := sorted(set(columns) - set(rows.columns)):
        raise DataError(f"{context}: missing columns {', '.join(missing)}")


def require_rows(rows: DataFrame, context: str) -> None:
    if rows.isEmpty():
        raise DataError(f"{context}: no rows")


def any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def any_not_finite(columns: Iterable[str]) -> Column:
    """Test whether any column is infinite or NaN. Spark orders NaN above infinity."""
    predicates = [f"abs(`{name}`) >= double('infinity')" for name in columns]
    return expr(" OR ".join(predicates) or "false")


def check_runner_rows(
    rows: DataFrame,
    context: str,
    faults: Mapping[str, Column],
    allow_empty: bool = False,
) -> None:
    """Check that runner keys are unique and non-null, and no row matches a `faults` condition."""
    faults = {"a null key": any_null(RUNNER_KEY), **faults}
    flags = [f"fault_{index}" for index in range(len(faults))]
    per_runner = rows.groupBy(*RUNNER_KEY).agg(
        (F.count("*") > 1).alias("repeated"),
        *[
            bool_or(condition).alias(flag)
            for flag, condition in zip(flags, faults.values())
        ],
    )
    total, *counts = per_runner.agg(
        F.count("*"), *map(count_if, ["repeated", *flags])
    ).first()
    errors = [
        f"{count} runners with {description}"
        for description, count in zip(["several rows", *faults], counts)
        if count
    ]
    raise_if_errors(context, errors if total or allow_empty else ["no rows"])


def check_feature_table(
    rows: DataFrame, features: FeatureSet, faults: Mapping[str, Column] | None = None
) -> None:
    """Require the expected column order, at least one row, unique non-null keys and finite values."""
    if rows.columns != features.table_columns:
        raise DataError(
            f"the output must have the columns {', '.join(features.table_columns)}"
        )
    default_checks = {
        "a missing identifier or result": any_null(
            [*IDENTITY_COLUMNS, "finish_position"]
        ),
        "a number that is not finite": any_not_finite(features.numeric),
    }
    check_runner_rows(rows, "the output", {**default_checks, **(faults or {})})


def check_baseline_preserved(baseline: DataFrame, outputs: Sequence[DataFrame]) -> None:
    """Check that the union of `outputs` contains exactly the same rows as the baseline.

    Compares sums of row hashes to avoid shuffling the rows.
    """
    # xxhash64 skips nulls, so pair each value with a null flag to preserve its position.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in MODEL_READY_COLUMNS)
    row_hash = expr(f"CAST(xxhash64({hash_args}) AS DECIMAL(28, 0))")
    signed_hashes = baseline.select((-row_hash).alias("digest"))
    for output_df in outputs:
        signed_hashes = signed_hashes.union(output_df.select(row_hash))
    if signed_hashes.agg(F.sum("digest")).first()[0]:
        raise DataError("the output: baseline rows were changed, lost or repeated")


def check_training_input(rows: DataFrame, features: FeatureSet) -> None:
    """Require the expected schema, non-null dates and results, both classes and valid features."""
    context = "the training input"
    require_columns(rows, features.table_columns, context)
    expected_types = dict.fromkeys([*features.numeric, "finish_position"], NumericType)
    raise_if_errors(
        context,
        [
            f"{name} has the type {rows.schema[name].dataType.simpleString()}"
            for name, expected in {**expected_types, "race_date": DateType}.items()
            if not isinstance(rows.schema[name].dataType, expected)
        ],
    )
    checks = {
        "a row lacks its date or result": bool_or(
            any_null(["race_date", "finish_position"])
        ),
        "only one class occurs": bool_and(is_top3_finish())
        == bool_or(is_top3_finish()),
        "a number is not finite": bool_or(any_not_finite(features.numeric)),
        **{f"{name} is entirely null": F.count(name) == 0 for name in features.names},
    }
    if "field_size" in features.names:
        checks["a field size is not positive"] = F.min("field_size") <= 0
    row_count, *failure_flags = rows.agg(F.count("*"), *checks.values()).first()
    errors = [message for message, failed in zip(checks, failure_flags) if failed]
    raise_if_errors(context, errors if row_count else ["no rows"])
