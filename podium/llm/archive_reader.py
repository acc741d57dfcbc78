"""Read WARC records directly from WACZ (ZIP) packages without extracting them.

The read fans out in three steps: list each package's members from its ZIP directory, read captures
from the index members in byte-range splits, and fetch records with range reads. This parallelizes
a single large package across many tasks, and filtering the index avoids reading unneeded records.
"""

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    from_json,
    get,
    lit,
    raise_error,
    sequence,
    when,
)

from podium.errors import DataError
from podium.llm.zip_directory import DEFLATED, STORED, read_members
from podium.session import broadcast_if_small, stage
from podium.sources.tables import task_file_system

_READ_CHUNK_BYTES = 2**20
_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"
_INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
_MEMBER_SCHEMA = (
    "path string, name string, method bigint, offset bigint, length bigint, size bigint"
)
_CDXJ_SCHEMA = "url string, mime string, digest string, filename string, offset string, length string"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def list_members(packages: DataFrame) -> DataFrame:
    """List each ZIP member's `name`, `method`, `offset`, `length` and `size` per distinct `path`.

    Paths must be URIs or absolute paths; nulls are ignored. An invalid ZIP file fails the job with
    an error naming the file, rather than silently dropping its records.
    """
    paths = packages.select("path").dropna().distinct()
    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(num_partitions).mapInArrow(_list_members, _MEMBER_SCHEMA)


def read_index(packages: DataFrame, split_bytes: int = 2**24) -> DataFrame:
    """Read the packages' CDXJ indexes, returning one row per capture with its record's byte range.

    The columns are `path`, `url`, `timestamp`, `mime`, `digest`, `offset` (within the package) and
    `length`. Uncompressed indexes are read in splits of `split_bytes`; compressed indexes are
    streamed. Each capture must point into a WARC member stored without ZIP compression.
    """
    members = stage(list_members(packages))
    indexes = members.filter(col("name").rlike(_INDEX_NAME_PATTERN) & (col("size") > 0))
    is_splittable = (col("method") == STORED) & ~col("name").endswith(".gz")
    step = when(is_splittable, split_bytes).otherwise(col("length"))
    starts = sequence(lit(0).cast("bigint"), col("length") - 1, step)
    splits = indexes.withColumn("start", explode(starts)).withColumn(
        "end", col("start") + step
    )
    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    lines = splits.repartition(num_partitions).mapInArrow(
        _read_lines, "path string, line string"
    )

    timestamp, json = (get(F.split("line", " ", 3), i) for i in (1, 2))
    captures = lines.withColumns(
        {"timestamp": timestamp, "at": from_json(json, _CDXJ_SCHEMA)}
    )
    captures = captures.withColumn("name", concat(lit("archive/"), "at.filename"))
    warcs = members.filter(
        col("name").startswith("archive/") & (col("method") == STORED)
    )
    joined = captures.join(broadcast_if_small(warcs), ["path", "name"], "left")
    start, length = (
        col("at")[name].try_cast("bigint") for name in ("offset", "length")
    )
    in_bounds = (start >= 0) & (length > 0) & (start + length <= col("length"))
    error_message = concat(
        "path", lit(": its index points outside its stored WARC members")
    )
    offset = when(in_bounds, col("offset") + start).otherwise(
        raise_error(error_message)
    )
    metadata_cols = ["path", "at.url", "timestamp", "at.mime", "at.digest"]
    return joined.select(*metadata_cols, offset.alias("offset"), length.alias("length"))


def read_records(index: DataFrame, split_bytes: int = 2**21) -> DataFrame:
    """Fetch the record for each `read_index` row, partitioning reads into `split_bytes` ranges.

    The columns are `path`, `offset`, `record_id`, `record_type`, `url`, `refers_to`, the WARC
    `headers` keyed by lowercase name, `http_headers` and the raw `payload`. Revisit records have no
    payload; see `resolve_revisits`. A corrupt record raises an error naming its package.
    """
    ranges = stage(index.select("path", "offset", "length"))
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    # The shuffled rows are tiny, so base the partition count on the bytes they reference.
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, total_bytes // (16 * split_bytes))
    partitioned = ranges.repartition(
        num_partitions, "path", floor(col("offset") / split_bytes)
    )
    records = partitioned.sortWithinPartitions("path", "offset").mapInArrow(
        _read_records,
        "path string, offset bigint, headers map<string, string>, http_headers string,"
        " payload binary",
    )
    header_keys = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    return records.withColumns(
        {name: col("headers")[key] for name, key in header_keys.items()}
    )


def resolve_revisits(records: DataFrame, own: Column, inherited: Column) -> DataFrame:
    """Select `own` from each record and `inherited` from the original that holds its payload.

    A non-revisit record is its own original. `inherited` is null if the original is missing from
    `records`. Pass the payload column to copy it, or just a digest or id to shuffle less data.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    value_cols = [own.alias("own"), when(~is_revisit, inherited).alias("inherited")]
    staged = stage(records.select("record_id", "record_type", "refers_to", *value_cols))
    originals = staged.filter(~is_revisit)
    targets = originals.select(col("record_id").alias("refers_to"), "inherited")
    revisits = staged.filter(is_revisit).select("own", "refers_to")
    referenced = targets.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved = revisits.join(
        stage(referenced.dropDuplicates(["refers_to"])), "refers_to", "left"
    )
    return originals.select("own", "inherited").union(
        resolved.select("own", "inherited")
    )


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    file_system, file_path = task_file_system(path)
    with file_system.open_input_file(file_path) as file:
        try:
            yield file
        except (DataError, zlib.error) as error:
            raise DataError(f"cannot read {path}: {error}") from error


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_archive(path) as file:
            members = [
                {"path": path, **member._asdict()} for member in read_members(file)
            ]
        if members:
            yield pa.RecordBatch.from_pylist(members)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open_archive(split["path"]) as file:
            partial_line = b""
            for chunk in _read_split_bytes(file, split):
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                captures = [
                    line for line in lines if line.strip() and not line.startswith(b"!")
                ]
                texts = pa.array(
                    [line.decode(errors="replace") for line in captures], pa.string()
                )
                yield pa.record_batch(
                    {"path": pa.repeat(split["path"], len(texts)), "line": texts}
                )


def _read_split_bytes(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield the index lines that start within the split, as byte chunks of bounded size."""
    member_end = split["offset"] + split["length"]
    start, end = (
        (
            _find_line_start(file, split["offset"] + pos, member_end)
            if pos
            else split["offset"]
        )
        for pos in (split["start"], split["end"])
    )
    chunks = (
        file.read_at(min(_READ_CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, _READ_CHUNK_BYTES)
    )
    if split["method"] not in (STORED, DEFLATED):
        raise DataError(
            f"{split['name']} uses the unknown ZIP method {split['method']}"
        )
    if split["method"] == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    yield from (
        _decompress_chunks(chunks, _GZIP) if split["name"].endswith(".gz") else chunks
    )
    yield b"\n"


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first position at or after `offset` that follows a newline, or `limit` if none."""
    for start in range(offset - 1, limit - 1, 4096):
        if (
            newline_pos := file.read_at(min(4096, limit - start), start).find(b"\n")
        ) >= 0:
            return start + newline_pos + 1
    return limit


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for data in chunks:
        while data:
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(data, _READ_CHUNK_BYTES)
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise DataError("a compressed index is cut off")


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index_rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for path, ranges in groupby(index_rows, itemgetter(0)):
        with _open_archive(path) as file:
            for group in _group_adjacent_ranges(ranges):
                start = group[0][1]
                data = file.read_at(group[-1][1] + group[-1][2] - start, start)
                rows = [
                    (
                        path,
                        pos,
                        *_parse_warc_record(data[pos - start : pos - start + n]),
                    )
                    for _, pos, n in group
                ]
                yield pa.record_batch(list(zip(*rows, strict=True)), _RECORD_SCHEMA)


def _group_adjacent_ranges(
    ranges: Iterator[tuple[str, int, int]],
) -> Iterator[list[tuple[str, int, int]]]:
    """Group contiguous byte ranges into reads of bounded size."""
    group = []
    for path, offset, length in ranges:
        if group and (
            offset != group[-1][1] + group[-1][2]
            or offset - group[0][1] >= _READ_CHUNK_BYTES
        ):
            yield group
            group = []
        group.append((path, offset, length))
    yield group


def _parse_warc_record(data: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse an optionally gzipped record into its WARC headers, HTTP headers and payload."""
    data = zlib.decompress(data, _GZIP) if data.startswith(_GZIP_MAGIC) else data
    raw_headers, _, body = data.partition(_HEADER_TERMINATOR)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise DataError("its index points at something that is no whole WARC record")
    block = body[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
    return headers, http_headers.decode("latin-1"), payload
