"""Read the feed's raw result files: CP932 CSV with 52 fields and no header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, when

from podium.errors import DataError
from podium.operators.validation import require_columns
from podium.schema import FEED_FIELDS
from podium.session import limit_arrow_batch_bytes, broadcast_if_small, stage
from podium.sources.delivered import (
    WINDOWS_31J,
    CsvFormat,
    file_bytes,
    explode_records,
    with_parsed_csv,
)

RESULT_FILE_FORMAT = CsvFormat(WINDOWS_31J, len(FEED_FIELDS))

# Keep Arrow batches small: any Python step in a scan holds several copies of its input in memory.
DECODE_BATCH_BYTES = 2**20


def fingerprint() -> Column:
    return sha2(file_bytes(), 256)


def scan_files(files: DataFrame) -> DataFrame:
    """Read, hash and decode each file once, and stage the result for downstream steps."""
    require_columns(files, ["file_name", "content"], "the result files")
    metadata = {
        "byte_count": length(file_bytes()).cast("bigint"),
        "sha256": fingerprint(),
    }
    with limit_arrow_batch_bytes(files.sparkSession, DECODE_BATCH_BYTES):
        return stage(
            with_parsed_csv(files.withColumns(metadata), RESULT_FILE_FORMAT).drop(
                "content"
            )
        )


def file_manifest(scanned: DataFrame) -> DataFrame:
    """Return the size, SHA-256, status and record count of each file from `scan_files`.

    The status is 'bad_encoding', 'empty', 'bad_layout', 'repeat' (an exact duplicate of a file with
    a lower id) or 'ok'. Only fingerprints are shuffled, never file contents.
    """
    require_columns(scanned, ["file_id"], "the result files")
    files_by_hash = scanned.groupBy(col("sha256").alias("first_with"))
    first_occurrences = files_by_hash.agg(F.min("file_id").alias("file_id"))
    duplicate_status = when(col("first_with").isNull(), "repeat")
    return scanned.join(first_occurrences, "file_id", "left").select(
        "file_id",
        "file_name",
        "byte_count",
        "sha256",
        coalesce("fault", duplicate_status, lit("ok")).alias("status"),
        "record_count",
    )


def rejected_files(manifest: DataFrame) -> DataFrame:
    return manifest.filter(col("status") != "ok")


def feed_records(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files into records with 52 named string columns, preserving the raw values."""
    records = explode_records(parsed_files)
    field_exprs = [
        f"fields[{position}] AS {name}" for position, name in enumerate(FEED_FIELDS)
    ]
    return records.selectExpr("* EXCEPT (fields)", *field_exprs)


def accepted_records(scanned: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the records of files with manifest status 'ok', keyed by file_id and record_number."""
    rejected = broadcast_if_small(rejected_files(manifest).select("file_id"))
    return feed_records(
        scanned.select("file_id", "records").join(rejected, "file_id", "left_anti")
    )


def require_unchanged(files: DataFrame, manifest: DataFrame) -> None:
    """Raise `DataError` if the files' fingerprints no longer match the manifest."""
    current_hashes = files.select("file_id", fingerprint().alias("sha256_now"))
    comparison = manifest.join(current_hashes, "file_id", "full")
    if changed_count := comparison.filter(
        ~col("sha256").eqNullSafe(col("sha256_now"))
    ).count():
        raise DataError(
            f"{changed_count} input files changed while they were being read"
        )
