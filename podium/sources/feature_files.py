"""Read model-ready tables shared by analysts as UTF-8 CSV files with a header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    expr,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from podium.functions.racing import target
from podium.functions.text import parse_iso_date, parse_numbers, two_digit_whole
from podium.operators.cleaning import prevent_filter_pushdown
from podium.operators.validation import require_columns
from podium.schema import BASE_FEATURES, MODEL_READY_COLUMNS, NULL_TOKENS, FeatureSet
from podium.sources.delivered import UTF8, CsvFormat, explode_records, with_parsed_csv

FEATURE_FILE_FORMAT = CsvFormat(UTF8)


def check_files(files: DataFrame, features: FeatureSet = BASE_FEATURES) -> DataFrame:
    """Add each file's `status`, `missing_columns`, `record_count`, `header` and `records`.

    The status is 'bad_encoding', 'empty', 'bad_layout', 'missing_columns', 'no_rows' or 'ok'.
    """
    require_columns(files, ["file_id", "content"], "the feature files")
    missing_columns = array_except(lit(sorted(features.table_columns)), "header")
    status = (
        when(col("fault").isNotNull(), col("fault"))
        .when(size(missing_columns) > 0, "missing_columns")
        .when(col("record_count") == 0, "no_rows")
        .otherwise("ok")
    )
    return with_parsed_csv(files, FEATURE_FILE_FORMAT).select(
        *files.columns,
        status.alias("status"),
        missing_columns.alias("missing_columns"),
        "record_count",
        "header",
        "records",
    )


def parse_typed_records(
    files: DataFrame, features: FeatureSet = BASE_FEATURES
) -> DataFrame:
    """Parse all records of the 'ok' files with strict type validation.

    Invalid records get a `fault` ('bad_date', 'bad_finish' or 'bad_number') and retain their
    original values in `raw_fields`. Both columns are null for valid records.
    """
    columns = features.table_columns
    indices = transform(
        lit(columns), lambda name: array_position("header", name).cast("int")
    )
    valid_files = check_files(files, features).filter(col("status") == "ok")
    records = explode_records(
        valid_files.select("file_id", indices.alias("places"), "records")
    )
    raw_records = records.selectExpr(
        "file_id",
        "record_number",
        "fields",
        *[
            f"element_at(fields, places[{index}]) AS {name}"
            for index, name in enumerate(columns)
        ],
    ).replace(list(NULL_TOKENS), None, columns)

    numeric_columns = [*features.numeric, "finish_position"]
    non_null_count = size(array_compact(array(*features.numeric)))
    typed = (
        raw_records.withColumns(
            {
                "numbers": parse_numbers(numeric_columns, " "),
                "numbers_given": non_null_count,
            }
        )
        .withColumns(
            {
                name: expr(f"numbers[{index}]")
                for index, name in enumerate(numeric_columns)
            }
        )
        .withColumn("finish_position", two_digit_whole(col("finish_position")))
        .withColumn("race_date", parse_iso_date("race_date"))
    )
    fault = (
        when(col("race_date").isNull(), "bad_date")
        .when(col("finish_position").isNull(), "bad_finish")
        .when(non_null_count < col("numbers_given"), "bad_number")
    )
    return prevent_filter_pushdown(typed.withColumn("fault", fault), ["fault"]).select(
        "file_id",
        "record_number",
        *columns,
        target().alias("target"),
        "fault",
        when(col("fault").isNotNull(), col("fields")).alias("raw_fields"),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("fault").isNull()).drop("fault", "raw_fields")


def filter_invalid_records(records: DataFrame) -> DataFrame:
    invalid_records = records.filter(col("fault").isNotNull())
    return invalid_records.select("file_id", "record_number", "fault", "raw_fields")


def compare_with_baselines(checked_files: DataFrame, records: DataFrame) -> DataFrame:
    """For each file with a `baseline_file_id`, count rows removed and added versus the baseline.

    `checked_files` comes from `check_files` and `records` from `filter_valid_records`. Each
    distinct experiment row is joined to its count in the baseline, so a shared baseline is never
    replicated per experiment.
    """
    pairs = checked_files.filter(col("baseline_file_id").isNotNull()).select(
        "file_id", "baseline_file_id"
    )
    row_counts = records.groupBy(
        "file_id", struct(*MODEL_READY_COLUMNS).alias("row")
    ).count()
    baseline_row_counts = row_counts.toDF("baseline_file_id", "row", "baseline_count")
    shared_counts = (
        row_counts.join(pairs, "file_id")
        .join(baseline_row_counts, ["baseline_file_id", "row"])
        .groupBy("file_id")
        .agg(F.sum(least("count", "baseline_count")).alias("shared_rows"))
    )
    file_totals = (
        checked_files.filter(col("status") == "ok")
        .join(records.groupBy("file_id").count(), "file_id", "left")
        .select("file_id", zeroifnull("count"))
    )
    comparison = (
        pairs.join(
            file_totals.toDF("baseline_file_id", "baseline_rows"), "baseline_file_id"
        )
        .join(file_totals.toDF("file_id", "experiment_rows"), "file_id")
        .join(shared_counts, "file_id", "left")
        .select(
            "file_id",
            "baseline_rows",
            "experiment_rows",
            (col("baseline_rows") - zeroifnull("shared_rows")).alias(
                "only_in_baseline"
            ),
            (col("experiment_rows") - zeroifnull("shared_rows")).alias(
                "only_in_experiment"
            ),
        )
    )
    diff_count = col("only_in_baseline") + col("only_in_experiment")
    return pairs.join(comparison, "file_id", "left").withColumn(
        "preserved", diff_count.eqNullSafe(0)
    )
