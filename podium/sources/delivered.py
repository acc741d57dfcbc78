"""Read delivered CSV files into a DataFrame with one row per file, and parse their records.

Spark's CSV reader validates records individually and silently replaces invalid bytes, whereas a
delivered file must be accepted or rejected as a whole, with a reason, and keep its record order.
Files are therefore read as binary content. The task that reads a file does only the sequential
work: decoding it and finding record boundaries. Records are then repartitioned before being split
into fields, so that one large file does not cause a straggler task. All of this runs in the JVM,
except decoding encodings other than `UTF8` and `WINDOWS_31J`, which sends whole files to Python.

A record ends at LF, CRLF or the end of the file, and empty lines are skipped. A field that
starts with a double quote may contain commas, line breaks and escaped (doubled) quotes.
"""

import codecs
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    encode,
    format_string,
    inline,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_validate_utf8,
    when,
)

from podium.operators.ordering import with_position
from podium.session import java_charsets, stage
from podium.sources.tables import (
    current_folder,
    location_uri,
    glob_paths,
    task_file_system,
)

UTF8 = "utf-8"
# The JVM's name for CP932.
WINDOWS_31J = "windows-31j"

# Single-byte CP932 codes missing from the JVM's charset, and the characters they map to.
_EXTRA_BYTES = "\x80\xa0\xfd\xfe\xff"
_EXTRA_CHARACTERS = "\x80\uf8f0\uf8f1\uf8f2\uf8f3"
# Matches a run of those bytes or of other characters; a lead byte also consumes its trail byte.
_BYTE_RUN = rf"(?s)[{_EXTRA_BYTES}]++|(?:[\x81-\x9f\xe0-\xfc].|[^{_EXTRA_BYTES}])++"
_BYTE_PRESERVING_ENCODING = "iso-8859-1"

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_EMPTY_LINES = r"\A(?:\r?\n)*+"
_FIRST_LINE = rf"{_EMPTY_LINES}({_FIELD}(?:,{_FIELD})*+(?:\n|\z))"
# Each match starts where the last one ended, so matching stops at the first malformed record.
_NEXT_LINE = rf"\G(?:\r?\n|{_FIELD}(?:,{_FIELD}){{%d}}+(?:\n|\z))"

# Marker and checksum files that Spark, Hadoop and this library write alongside data files.
_METADATA_FILE_PATTERN = r"/(_SUCCESS|_COMMITTED|\.[^/]*\.crc)$"
_BYTES_PER_TASK = 2**27
_BYTES_PER_PIECE = 2**16


@dataclass(frozen=True)
class CsvFormat:
    """CSV encoding and field count. If the count is omitted, it is inferred from a header row."""

    encoding: str
    field_count: int | None = None


def read_delivered_files(spark: SparkSession, location: str) -> DataFrame:
    """Read files into a DataFrame of (file_id, file_name, content).

    The location contains either a Parquet table with that schema or raw files, which are assigned
    IDs in path order. Tasks list and open raw files directly, since Spark's file sources skip
    empty files and names that start with an underscore or a dot. Only the file listing is
    shuffled to assign IDs; contents are read afterwards.
    """
    folder = current_folder(spark, location)
    if folder.endswith(".parquet") or glob_paths(spark, f"{folder}/*.parquet"):
        return spark.read.parquet(folder)
    listing_df = _list_files(spark, folder).filter(
        ~col("file_name").rlike(_METADATA_FILE_PATTERN)
    )
    indexed_df = stage(with_position(listing_df, [], ["file_name"], "file_id"))
    total_bytes = indexed_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    repartitioned_df = indexed_df.select("file_id", "file_name").repartition(
        num_partitions
    )
    return repartitioned_df.mapInArrow(
        _read_file_contents, "file_id bigint, file_name string, content binary"
    )


def file_bytes() -> Column:
    """Return the `content` column with nulls replaced by empty bytes."""
    return coalesce("content", lit(b""))


def with_parsed_csv(files_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse each file, adding `header`, `records` and `record_count`, or a `fault` on failure."""
    # Wrap a single expression in a generator so that downstream filters do not re-evaluate it.
    # Separate columns for a file's text and lines would be copied into the row at every step.
    parsed_csv = _bind_once(
        _decode_content(csv_format.encoding),
        lambda text: _parse_csv_text(text, csv_format),
    )
    with java_charsets(files_df.sparkSession):
        parsed_df = files_df.select("*", inline(array(parsed_csv)))
    return parsed_df.withColumn("record_count", array_size("records").cast("bigint"))


def parse_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""

    def unquote_field(field: Column) -> Column:
        unescaped = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    simple_split = when(~record.contains('"'), split(record, ","))
    return simple_split.otherwise(transform(raw_fields, unquote_field))


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode `records` from `with_parsed_csv` into rows with `record_number` and `fields`."""
    passthrough_cols = [name for name in files_df.columns if name != "records"]
    lines_df = files_df.select(
        *passthrough_cols, posexplode("records").alias("place", "line")
    ).hint("rebalance")
    return lines_df.select(
        *passthrough_cols,
        (col("place") + 1).cast("bigint").alias("record_number"),
        _strip_line_ending(col("line")).alias("record"),
    ).select(
        *passthrough_cols, "record_number", parse_fields(col("record")).alias("fields")
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _parse_csv_text(text: Column, csv_format: CsvFormat) -> Column:
    """Parse a file's text into a struct of `fault`, `header` and `records`."""
    if csv_format.field_count:
        header, field_count = lit(None).cast("array<string>"), lit(
            csv_format.field_count
        )
    else:
        first_line = regexp_extract(text, _FIRST_LINE, 1)
        header = _bind_once(
            first_line, lambda line: parse_fields(_strip_line_ending(line))
        )
        field_count = size(header)

    def detect_fault(lines: Column) -> Column:
        matched_bytes = aggregate(
            lines, lit(0), lambda acc, line: acc + octet_length(line)
        )
        return (
            when(text.isNull(), "bad_encoding")
            .when(text.rlike(rf"{_EMPTY_LINES}\z"), "empty")
            .when(matched_bytes < octet_length(text), "bad_layout")
        )

    def build_result(lines: Column, fault: Column) -> Column:
        records = F.filter(lines, lambda line: ~line.isin("", "\n", "\r\n"))
        if not csv_format.field_count:
            records = F.filter(records, lambda _, index: index > 0)
        return struct(
            fault.alias("fault"),
            when(fault.isNull(), header).alias("header"),
            when(fault.isNull(), records).alias("records"),
        )

    matched_lines = regexp_extract_all(
        text, format_string(_NEXT_LINE, field_count - 1), lit(0)
    )
    return _bind_once(
        matched_lines,
        lambda lines: _bind_once(
            detect_fault(lines), lambda fault: build_result(lines, fault)
        ),
    )


def _strip_line_ending(line: Column) -> Column:
    ending_length = (
        when(line.endswith("\r\n"), 2).when(line.endswith("\n"), 1).otherwise(0)
    )
    return left(line, length(line) - ending_length)


def _decode_content(encoding: str) -> Column:
    """Decode file content to text without a byte order mark, or null if the bytes are invalid."""
    if encoding == UTF8:
        text = try_validate_utf8(file_bytes().cast("string"))
        return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    if encoding == WINDOWS_31J:
        return _decode_cp932(file_bytes())

    @arrow_udf("string")
    def decode(contents: pa.Array) -> pa.Array:
        return _decode_in_chunks(contents, encoding)

    return decode(file_bytes())


def _decode_cp932(content: Column) -> Column:
    """Decode CP932 in the JVM. On failure, retry with `_EXTRA_BYTES` mapped separately."""

    def null_if_malformed(text: Column) -> Column:
        return _bind_once(
            text, lambda decoded: when(~decoded.contains("\ufffd"), decoded)
        )

    def decode_run(byte_run: Column) -> Column:
        extra_chars = translate(byte_run, _EXTRA_BYTES, _EXTRA_CHARACTERS)
        standard_chars = F.decode(
            encode(byte_run, _BYTE_PRESERVING_ENCODING), WINDOWS_31J
        )
        return when(
            substring(byte_run, 1, 1).isin(*_EXTRA_BYTES), extra_chars
        ).otherwise(standard_chars)

    byte_runs = regexp_extract_all(
        F.decode(content, _BYTE_PRESERVING_ENCODING), lit(_BYTE_RUN), lit(0)
    )
    fallback_text = array_join(transform(byte_runs, decode_run), "")
    return coalesce(
        null_if_malformed(F.decode(content, WINDOWS_31J)),
        null_if_malformed(fallback_text),
    )


def _decode_in_chunks(contents: pa.Array, encoding: str) -> pa.Array:
    """Decode files in chunks directly into the output buffer to avoid copying whole files."""
    data_buffer = bytearray()
    offsets = [0]
    validity = []
    for content in contents:
        raw_bytes = memoryview(content.as_buffer())
        chunk_starts = range(0, len(raw_bytes), _BYTES_PER_PIECE)
        chunks = (
            bytes(raw_bytes[start : start + _BYTES_PER_PIECE]) for start in chunk_starts
        )
        try:
            for text in codecs.iterdecode(chunks, encoding):
                data_buffer += text.encode()
            validity.append(True)
        except UnicodeDecodeError:
            del data_buffer[offsets[-1] :]
            validity.append(False)
        offsets.append(len(data_buffer))
    metadata_buffers = [
        pa.array(validity, pa.bool_()).buffers()[1],
        pa.array(offsets, pa.int32()).buffers()[1],
    ]
    return pa.Array.from_buffers(
        pa.string(), len(contents), [*metadata_buffers, pa.py_buffer(data_buffer)]
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` and `size` of all files under a folder, traversing breadth-first."""
    folders_df = spark.range(1).select(
        lit(location_uri(spark, folder)).alias("file_name")
    )
    files_df = None
    while not folders_df.isEmpty():
        repartitioned_df = folders_df.repartition(spark.sparkContext.defaultParallelism)
        entries_df = stage(
            repartitioned_df.mapInArrow(
                _list_folder_entries, "file_name string, size bigint"
            )
        )
        new_files_df = entries_df.filter("size IS NOT NULL")
        folders_df = entries_df.filter("size IS NULL")
        files_df = new_files_df if files_df is None else files_df.union(new_files_df)
    return files_df


def _list_folder_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each folder's entries, with null sizes for subfolders. A file URI yields that file."""
    for uri in (uri for batch in batches for uri in batch["file_name"].to_pylist()):
        file_system, path = task_file_system(uri)
        if (file_info := file_system.get_file_info(path)).is_file:
            yield pa.record_batch({"file_name": [uri], "size": [file_info.size]})
        elif entries := file_system.get_file_info(FileSelector(path)):
            names = [f"{uri.rstrip('/')}/{quote(entry.base_name)}" for entry in entries]
            sizes = [entry.size if entry.is_file else None for entry in entries]
            yield pa.record_batch(
                {"file_name": names, "size": pa.array(sizes, pa.int64())}
            )


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        file_system, path = task_file_system(row["file_name"][0].as_py())
        with file_system.open_input_file(path) as file:
            yield row.append_column("content", pa.array([file.readall()], pa.binary()))
