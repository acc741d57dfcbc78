"""Write pages as WARC 1.1 records in WACZ (ZIP) packages.

Each task streams its pages into uniquely named packages. The manifest lists only packages from
successful task attempts, so readers never see output left by failed or lost attempts.
"""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    when,
)

from podium.llm.host_shards import extract_host
from podium.session import broadcast_if_small, stage
from podium.sources.tables import location_uri, task_file_system, write_table

PAGE_ID_HEADER = "WARC-Page-ID"

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
# Capped because each package's index is sorted in memory.
_MAX_RECORDS_PER_PACKAGE = 100_000


def write_packages(
    pages: DataFrame,
    location: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 2**30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row and return a manifest of `path`, `records` and `bytes` per package.

    The manifest is also saved to `{location}/manifest`. The payload is the UTF-8 encoded HTML, or
    empty if the HTML is null. Identical payloads of at least `min_revisit_bytes` are deduplicated:
    the lowest id is written as a response and the others as revisits that refer to it. Rows with
    the same id and payload produce duplicate records. The id is stored in the `PAGE_ID_HEADER`
    header, which is omitted for null ids. Characters outside printable ASCII in ids and URLs are
    percent-encoded, and a null URL becomes `about:blank`.
    """
    payload = coalesce(html, lit("")).cast("binary")
    hashed_pages = pages.select(
        col(page_id).alias("id"),
        coalesce(url, lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_stats = by_digest.agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    originals = stage(digest_stats.filter(col("copies") > 1).select("digest", "first"))
    is_revisit = col("first").isNotNull() & ~col("id").eqNullSafe(col("first"))
    records = hashed_pages.join(broadcast_if_small(originals), "digest", "left").select(
        col("id").cast("string"),
        "url",
        _surt_key("url").alias("key"),
        "digest",
        _record_id("id").alias("record_id"),
        when(is_revisit, _record_id("first")).alias("refers_to"),
        length("payload").alias("size"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    folder = location_uri(pages.sparkSession, f"{location}/packages")
    moment = (captured_at or datetime.now(UTC)).astimezone(UTC)
    writer = partial(_write_partition, folder, moment, package_bytes, compression_level)
    manifest = records.mapInArrow(writer, "path string, records bigint, bytes bigint")
    return write_table(manifest, f"{location}/manifest")


def _record_id(page_id: str) -> Column:
    """Build a deterministic name-based UUID so revisits can refer to originals without a lookup."""
    digest = md5(concat_ws(" ", "digest", col(page_id).cast("string")))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _surt_key(url: str) -> Column:
    """Build the SURT index sort key: `https://www.example.org/a` becomes `org,example,www)/a`."""
    host = array_join(reverse(split(extract_host(url), r"\.")), ",")
    path = regexp_extract(url, r"^(?:[^/?#]*//[^/?#]*)?/?([^#]*)", 1)
    return concat(host, lit(")/"), lower(path))


def _write_partition(
    folder: str,
    moment: datetime,
    package_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    file_system, directory = task_file_system(folder)
    for first_row in rows:
        name = f"{uuid.uuid4().hex}.wacz"
        file_system.create_dir(directory)
        with file_system.open_output_stream(
            f"{directory}/{name}", buffer_size=2**20
        ) as file:
            with zipfile.ZipFile(file, "w") as package:
                count = _write_package(
                    package, chain([first_row], rows), moment, package_bytes, level
                )
            size = file.tell()
        yield pa.record_batch(
            {"path": [f"{folder}/{name}"], "records": [count], "bytes": [size]}
        )


def _write_package(
    package: zipfile.ZipFile,
    rows: Iterator[dict],
    moment: datetime,
    target_bytes: int,
    level: int,
) -> int:
    """Write rows until the package is full, then write its index, page list and metadata."""
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    captures = []
    pages = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]
    offset, checksum = 0, hashlib.sha256()
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
        for row in rows:
            url = _percent_encode(row["url"])
            record = zlib.compress(
                _serialize_warc_record(row, url, date), level, _GZIP_WBITS
            )
            warc.write(record)
            checksum.update(record)
            capture = {
                "url": url,
                "mime": "warc/revisit" if row["refers_to"] else "text/html",
                "digest": f"sha256:{row['digest']}",
                "filename": _WARC_NAME,
                "offset": offset,
                "length": len(record),
            }
            key = quote(row["key"], "/),?=&%")
            captures.append(f"{key} {timestamp} {json.dumps(capture)}")
            pages.append(json.dumps({"url": url, "ts": date}))
            offset += len(record)
            if offset >= target_bytes or len(captures) >= _MAX_RECORDS_PER_PACKAGE:
                break

    resources = [
        _build_resource_entry(f"archive/{_WARC_NAME}", checksum.hexdigest(), offset)
    ]
    for name, lines in {
        "indexes/index.cdx": sorted(captures),
        "pages/pages.jsonl": pages,
    }.items():
        data = "".join(f"{line}\n" for line in lines).encode()
        package.writestr(name, data)
        resources.append(
            _build_resource_entry(name, hashlib.sha256(data).hexdigest(), len(data))
        )
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(metadata))
    return len(captures)


def _serialize_warc_record(row: dict, url: str, date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE.format(row["size"]).encode() + (row["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        PAGE_ID_HEADER: row["id"] and _percent_encode(row["id"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _percent_encode(text: str) -> str:
    return quote(text, punctuation)


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
