"""Parse pages and store them in compressed, size-bounded shards partitioned by host."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType
from xxhash import xxh128_digest

from podium.llm.arrays import flatten
from podium.llm.html_blocks import extract_blocks
from podium.llm.words import slice_text_batch
from podium.session import broadcast_if_small, stage

_BATCH_BYTES = 2**21
_PARSED_SCHEMA = (
    "lines binary, version binary, boxes array<bigint>, marks array<tinyint>"
)
_SHARD_COLUMNS = ["host", "shard", "shards"]
_PAGE_COLUMNS = ["id", "url", "version", "boxes", "marks"]


class Shard:
    """The decompressed blocks of one shard. Page `i` spans blocks `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        lines = pa.array([zstandard.decompress(row["lines"][0].as_py())], pa.string())
        self.texts = pc.split_pattern(lines, "\n").flatten()[:-1]
        self.boxes, self.offsets = flatten(row["boxes"][0].values)
        self.marks, _ = flatten(row["marks"][0].values)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    host = regexp_extract(url, r"^(?:[^/?#]*//)(?:[^/?#]*@)?([^/?#:]*)", 1)
    return coalesce(lower(host), lit(""))


def build_host_shards(
    pages: DataFrame, shard_bytes: int, shard_pages: int
) -> DataFrame:
    """Parse (`id`, `url`, `html`) rows and hash-partition each host's pages into shards.

    `shard_bytes` and `shard_pages` set the approximate shard size. Each materialised row holds the
    `host`, that host's shard count (`shards`), a globally unique `shard` ID, and arrays with one
    entry per page. Pages of the same host with identical blocks share a `version`.
    """
    pages_df = pages.fillna({"html": ""}).withColumn("host", extract_host("url"))
    shards_needed = greatest(
        F.sum(octet_length("html")) / shard_bytes, count("*") / shard_pages
    )
    large_hosts_df = (
        pages_df.groupBy("host")
        .agg(ceil(shards_needed).alias("shards"))
        .filter(col("shards") > 1)
    )
    joined_df = pages_df.join(
        broadcast_if_small(stage(large_hosts_df)), "host", "left"
    ).fillna({"shards": 1})
    sharded_df = joined_df.withColumn(
        "shard", pmod(xxhash64("id", "url", "html"), "shards")
    )

    page_schema = StructType(
        [
            *sharded_df.drop("html").schema.toNullable(),
            *StructType.fromDDL(_PARSED_SCHEMA),
        ]
    )
    array_fields = [
        StructField(name, ArrayType(page_schema[name].dataType))
        for name in _PAGE_COLUMNS
    ]
    shard_schema = StructType(
        [
            *[page_schema[name] for name in _SHARD_COLUMNS],
            *array_fields,
            page_schema["lines"],
        ]
    )
    packed_df = (
        sharded_df.mapInArrow(_parse_pages, page_schema)
        .groupBy("host", "shard")
        .applyInArrow(_pack_shard, shard_schema)
    )
    return stage(packed_df.withColumn("shard", monotonically_increasing_id()))


def list_shard_pages(shards: DataFrame) -> DataFrame:
    """Return one row per page with its `shard`, index within the shard (`page`) and `version`."""
    return shards.select("shard", posexplode("version").alias("page", "version"))


def map_shards(
    shards: DataFrame,
    side_input: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup on `shard` and apply `func` to each shard row and its matching `side_input` rows."""
    cogrouped = shards.groupBy("shard").cogroup(side_input.groupBy("shard"))
    return cogrouped.applyInArrow(lambda row, side_rows: func(row, side_rows), schema)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with its compressed text blocks to avoid shuffling markup."""
    compressor = zstandard.ZstdCompressor(1)
    for batch in batches:
        for batch_slice in slice_text_batch(batch["html"], _BATCH_BYTES):
            pages, parse_cache = batch[batch_slice], {}
            lines, versions, boxes, marks = [], [], [], []
            for host, html in zip(
                pages["host"].tolist(), pages["html"].tolist(), strict=True
            ):
                blocks = list(extract_blocks(html, parse_cache))
                text = "".join([f"{block.text}\n" for block in blocks]).encode()
                lines.append(compressor.compress(text))
                boxes.append([block.box for block in blocks])
                marks.append([block.marks for block in blocks])
                versions.append(
                    xxh128_digest(repr((host, boxes[-1], marks[-1])).encode() + text)
                )
            yield (
                pages.drop_columns("html")
                .append_column("lines", pa.array(lines, pa.binary()))
                .append_column("version", pa.array(versions, pa.binary()))
                .append_column("boxes", pa.array(boxes, pa.list_(pa.int64())))
                .append_column("marks", pa.array(marks, pa.list_(pa.int8())))
            )


def _pack_shard(pages: pa.Table) -> pa.Table:
    lines = b"".join(
        map(zstandard.ZstdDecompressor().decompress, pages["lines"].to_pylist())
    )
    page_cols = {
        name: pa.ListArray.from_arrays([0, len(pages)], pages[name].combine_chunks())
        for name in _PAGE_COLUMNS
    }
    shard_cols = {name: pages[name][:1] for name in _SHARD_COLUMNS}
    return pa.table(shard_cols | page_cols | {"lines": [zstandard.compress(lines)]})
