"""Read and write versioned job tables on any Hadoop file system.

Jobs never overwrite or delete. Each write goes to a new version folder under its location and is
committed only once its marker file exists, so an interrupted job or a failed check leaves nothing
visible to readers, and a rerun simply adds the next version:

    model_ready/v000001-5f0c2a1e/part-*.parquet     interrupted: no marker, ignored
    model_ready/v000001-b7d94c03/part-*.parquet
    model_ready/v000001-b7d94c03/_COMMITTED

The commit marker records the format and schema, so downstream jobs can read CSV and
date-partitioned tables the same way as plain Parquet.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, is_valid_utf8
from pyspark.sql.types import StructType

from podium.errors import DataError, LocationError
from podium.operators.validation import raise_if_errors, require_columns
from podium.schema import FEATURE_SETS, NULL_TOKENS, FeatureSet
from podium.session import hadoop_path

# Jobs accept input tables as locations or DataFrames.
Source = str | DataFrame

# Minimum row count for partitioning by race date. Smaller tables would produce tiny files.
DATE_PARTITION_ROWS = 20_000_000

_COMMIT_MARKER = "_COMMITTED"

# RFC 4180 quoting with no whitespace trimming, so strings round-trip unchanged.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
# With an unused null token, unquoted empty fields read as null and quoted ones as empty strings.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\uffff"},
}


@dataclass(frozen=True)
class Version:
    number: int
    folder: str


def location_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, for tasks that open files directly."""
    return hadoop_path(spark, location)[1].toUri().toASCIIString()


def task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI, accepting Hadoop's s3a and s3n schemes."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def require_no_overlap(spark: SparkSession, output: str, source: str) -> None:
    """Raise `LocationError` if the output path equals, contains or is inside the input path."""
    output_path, source_path = (
        hadoop_path(spark, location)[1].toString().rstrip("/") + "/"
        for location in (output, source)
    )
    if output_path.startswith(source_path) or source_path.startswith(output_path):
        raise LocationError(f"the output {output} must lie outside the input {source}")


def list_versions(spark: SparkSession, location: str) -> list[Version]:
    """List the committed versions at a location, oldest first."""
    folders = [
        path.rpartition("/")[0]
        for path in glob_paths(spark, f"{location}/v*/{_COMMIT_MARKER}")
    ]
    by_version = {
        int(folder.rpartition("/v")[2].partition("-")[0]): folder for folder in folders
    }
    return [Version(number, by_version[number]) for number in sorted(by_version)]


def latest_version(spark: SparkSession, location: str) -> int:
    """Return the latest committed version number, or 0 if there is none."""
    return max(
        (version.number for version in list_versions(spark, location)), default=0
    )


def write_table(
    rows: DataFrame,
    location: str,
    file_format: str = "parquet",
    check: Callable[[DataFrame], None] | None = None,
    version: int | None = None,
    about_rows: int = 0,
) -> DataFrame:
    """Write `rows` as the next table version and return the data read back from storage.

    `check` validates the written data before the commit and can abort it by raising. A Parquet
    table is partitioned by `race_date` if its estimated row count, `about_rows`, is at least
    `DATE_PARTITION_ROWS`.
    """
    spark = rows.sparkSession
    version_number = version or latest_version(spark, location) + 1
    folder = f"{location}/v{version_number:06d}-{uuid.uuid4().hex[:8]}"
    writer = rows.write
    if about_rows >= DATE_PARTITION_ROWS and file_format == "parquet":
        writer = rows.hint("rebalance", "race_date").write.partitionBy("race_date")
    writer.save(folder, file_format, **_WRITE_OPTIONS[file_format])
    written_df = _load(spark, folder, file_format, rows.schema)
    if check:
        check(written_df)
    _commit(spark, folder, {"format": file_format, "schema": rows.schema.jsonValue()})
    return written_df


def write_result(result_df: DataFrame, location: str) -> DataFrame:
    """Write results as CSV for review and spreadsheet use, and return the data read back."""
    return write_table(result_df, location, "csv")


def current_folder(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest committed version, or `location` if it is unversioned."""
    if versions := list_versions(spark, location):
        return versions[-1].folder
    if not glob_paths(spark, location) or glob_paths(
        spark, f"{location}/v??????-????????"
    ):
        raise LocationError(f"there is no complete table at {location}")
    return location


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest committed version, falling back to plain Parquet or a feature CSV."""
    return read_folder(spark, current_folder(spark, location))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    if metadata := _read_commit_metadata(spark, folder):
        schema = StructType.fromJson(metadata["schema"])
        return _load(spark, folder, metadata["format"], schema)
    if folder.endswith(".csv") or glob_paths(spark, f"{folder}/*.csv"):
        return _read_feature_csv(spark, folder)
    return spark.read.parquet(folder)


def open_input(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Return a job's input as a DataFrame, checking that a source path does not overlap `output`."""
    if isinstance(source, DataFrame):
        return source
    require_no_overlap(spark, output, source)
    return read_table(spark, source)


def read_csv_text(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV with a header as string columns. Raise `DataError` if it is empty or not UTF-8."""
    folder = current_folder(spark, location)
    lines = spark.read.text(folder).filter(col("value") != "")
    is_utf8 = lines.agg(bool_and(is_valid_utf8("value"))).first()[0]
    if not is_utf8:
        raise DataError(f"{location}: {'empty' if is_utf8 is None else 'not UTF-8'}")
    return spark.read.load(folder, "csv", enforceSchema=False, **_READ_OPTIONS["csv"])


def read_csv_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the columns of `schema` from a UTF-8 CSV table, matching them by header name."""
    return cast_to_schema(read_csv_text(spark, location), schema, location)


def cast_to_schema(text: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Select and cast the columns of `schema`, raising on missing columns or failed casts."""
    target_schema = StructType.fromDDL(schema)
    require_columns(text, target_schema.names, source_name)
    casts = {
        field.name: col(field.name).try_cast(field.dataType) for field in target_schema
    }
    _require_valid_casts(text, casts, source_name)
    return text.withColumns(casts).select(*casts)


def _require_valid_casts(
    text: DataFrame, casts: Mapping[str, Column], source_name: str
) -> None:
    failure_counts = [
        count(name) - count(cast_expr) for name, cast_expr in casts.items()
    ]
    counts = zip(casts, text.agg(*failure_counts).first())
    raise_if_errors(
        source_name, [f"{n} unreadable values in {name}" for name, n in counts if n]
    )


def _read_feature_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read an external CSV's identifier, known feature and result columns with standard types."""
    raw_df = read_csv_text(spark, location)
    known_features = FeatureSet.union(FEATURE_SETS.values())
    require_columns(raw_df, FEATURE_SETS["base"].table_columns, location)
    names = tuple(name for name in known_features.names if name in raw_df.columns)
    features = FeatureSet(
        names, tuple(name for name in names if name in known_features.categorical)
    )
    normalized_df = raw_df.replace(list(NULL_TOKENS), None, list(features.numeric))
    return cast_to_schema(normalized_df, features.table_schema, location)


def _load(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    df = spark.read.load(folder, file_format, schema, **_READ_OPTIONS[file_format])
    return df if df.columns == schema.names else df.select(*schema.names)


def _commit(spark: SparkSession, folder: str, description: dict) -> None:
    file_system, marker = hadoop_path(spark, f"{folder}/{_COMMIT_MARKER}")
    stream = file_system.create(temp_marker := marker.suffix(".draft"), False)
    stream.write(json.dumps(description).encode())
    stream.close()
    if not file_system.rename(temp_marker, marker):
        raise LocationError(f"cannot commit {folder}")


def _read_commit_metadata(spark: SparkSession, folder: str) -> dict | None:
    if not glob_paths(spark, f"{folder}/{_COMMIT_MARKER}"):
        return None
    file_system, marker = hadoop_path(spark, f"{folder}/{_COMMIT_MARKER}")
    stream = file_system.open(marker)
    try:
        return json.loads(stream.readAllBytes() or "null")
    finally:
        stream.close()
