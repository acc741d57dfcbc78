import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from podium.errors import DataError
from podium.llm import queries
from podium.llm.archive_reader import read_index, read_records, resolve_revisits
from podium.llm.archive_writer import write_packages
from podium.llm.zip_directory import read_members
from tests.helpers import connect_duckdb
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    make_df_with_colliding_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_zip(members, comment=b"", deflated=()):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(name, content, zipfile.ZIP_DEFLATED * (name in deflated))
    return buffer.getvalue()


def reference_descriptions(rows):
    for page_id, _, page in rows:
        payload = (page or "").encode()
        first_id = min(
            (n for n, _, other in rows if other == page and n is not None), default=None
        )
        is_revisit = len(payload) >= 100 and page_id != first_id
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def package_table(spark, tmp_path, data):
    (tmp_path / "other.wacz").write_bytes(data)
    return spark.createDataFrame(
        [(str(tmp_path / "other.wacz"),)] * 2 + [(None,)], "path string"
    )


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + b"x" * 40])
def test_read_members_supports_zip_and_zip64(monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    members = {
        "empty": b"",
        "archive/東京.warc": b"a" * 300,
        "late": b"b",
        "last": b"c" * 99,
    }
    data = make_zip(members, comment)
    assert (b"PK\x06\x06" in data) == zip64
    if zip64:
        # Mimic a very large file, whose end of central directory record defers to the ZIP64 one.
        eocd_offset = len(data) - len(comment) - 22
        data = data[: eocd_offset + 8] + b"\xff" * 12 + data[eocd_offset + 20 :]
    actual = read_members(pa.BufferReader(data))
    assert {m.name: data[m.offset : m.offset + m.length] for m in actual} == members


def test_read_members_rejects_corrupt_central_directory():
    # Deliberately corrupted for the test.
    data = make_zip({"a": b"text"})
    for corrupt in (
        b"",
        b"no zip" * 9,
        data[:-1],
        data[5:],
        data.replace(b"PK\x01", b"XX\x01"),
    ):
        with pytest.raises(DataError):
            list(read_members(pa.BufferReader(corrupt)))
    assert list(read_members(pa.BufferReader(make_zip({})))) == []


def test_payloads_round_trip_with_small_packages_and_splits(spark, tmp_path):
    # This synthetic page mimics the boundary between two WARC records.
    fake_boundary = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4
    pages = [
        *EDGE_CASE_TEXTS,
        *[fake_boundary] * 20,
        *[f"<p>{n}</p>" * 30 for n in range(30)],
    ]
    rows = [(n, f"https://example.org/{n}", page) for n, page in enumerate(pages)]
    options = {"package_bytes": 6000, "captured_at": datetime(2020, 1, 2, tzinfo=UTC)}
    manifest_df = write_packages(
        spark.createDataFrame(rows, PAGE_SCHEMA), f"{tmp_path}/a b", **options
    )
    assert manifest_df.count() > 2 and sum(
        row.records for row in manifest_df.collect()
    ) == len(rows)

    index_df = read_index(manifest_df, split_bytes=101)
    records_df = read_records(index_df, split_bytes=1000)
    payloads = resolve_revisits(records_df, col("url"), col("payload")).collect()
    assert sorted_tuples(payloads) == sorted_tuples(
        (url, (page or "").encode()) for _, url, page in rows
    )
    (record,) = read_records(index_df.filter(col("url").endswith("/3"))).collect()
    assert (record.payload, record.headers["warc-date"]) == (
        b"one",
        "2020-01-02T00:00:00Z",
    )

    for path in (tmp_path / "a b/packages").iterdir():
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"


@pytest.fixture
def foreign_members():
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: a\r\n b\r\nContent-Length: 2"
    record = header + b"\r\n\r\nhi\r\n\r\n"

    def make_index_line(name, offset, length):
        location = {"filename": name, "offset": str(offset), "length": str(length)}
        return f"org,example)/ 2020 {json.dumps(location)}\n".encode()

    index_lines = [
        make_index_line("a.warc", offset, len(record)) for offset in (0, len(record))
    ]
    return {
        "archive/a.warc": record * 2,
        "archive/b.warc.gz": gzip.compress(record),
        "indexes/a.cdx.gz": b"".join(map(gzip.compress, index_lines)),
        "indexes/b.cdxj": b"!meta {}\n"
        + make_index_line("b.warc.gz", 0, len(gzip.compress(record))),
    }


def test_reads_third_party_packages(spark, tmp_path, foreign_members):
    data = make_zip(foreign_members, deflated=["indexes/b.cdxj"])
    records = read_records(read_index(package_table(spark, tmp_path, data))).collect()
    actual = [(row.record_type, row.headers["x-note"], row.payload) for row in records]
    assert actual == [("resource", "a b", b"hi")] * 3


def test_deflated_warc_member_raises_error_with_package_name(
    spark, tmp_path, foreign_members
):
    data = make_zip(foreign_members, deflated=["archive/a.warc"])
    with pytest.raises(PySparkException, match="other.wacz: its index points outside"):
        read_index(package_table(spark, tmp_path, data)).collect()


@pytest.mark.parametrize("count", [0, None])
def test_archived_pages_match_reference_on_edge_cases_and_empty_input(
    spark, tmp_path, count
):
    pages = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["é" * 50, "e" * 99] * 2]
    rows = [
        (50 - n, [None, "", "http://é/a b\r\nX: y"][n % 3], p)
        for n, p in enumerate(pages)
    ]
    rows = [*rows, rows[8], rows[18], (None, None, "é" * 50), (None, None, "z" * 200)][
        :count
    ]
    pages_df = make_df_with_colliding_columns(
        spark, rows, PAGE_SCHEMA, ["id", "key", "digest"]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted_tuples(actual) == sorted_tuples(reference_descriptions(rows))


def test_archived_pages_match_reference_on_small_dataset(spark, small_data):
    rows = connect_duckdb(small_data).sql("FROM pages").fetchall()
    actual = queries.archived_pages(spark, small_data).collect()
    assert sorted_tuples(actual) == sorted_tuples(reference_descriptions(rows))
