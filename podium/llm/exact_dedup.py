"""Exact deduplication using content-defined chunking.

Texts are split at boundaries chosen by a rolling hash, and each distinct chunk gets an ID that is
verified against its bytes. Two texts are equal if and only if their recipes (ordered lists of chunk
IDs) match. Each chunk is shuffled at most once per task; whole documents are never shuffled.
"""

import hashlib
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    posexplode_outer,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from podium.errors import PodiumError
from podium.llm.words import (
    SPACE,
    WHITESPACE,
    concat_texts,
    to_binary_array,
    slice_text_batch,
)
from podium.session import broadcast_if_small, stage

_GEAR_WINDOW = 16
_GEAR_TABLE = np.array(
    [xxh64_intdigest(bytes([code])) % 2**16 for code in range(256)], np.uint16
)
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking. None of them affect the deduplication result.

    After `min_bytes`, each byte ends the chunk with probability 1 / `spacing`, up to a limit of
    `max_bytes`. `digest_bits` is the width of the hash used for candidate chunk IDs.
    """

    min_bytes: int = 512
    spacing: int = 1024
    max_bytes: int = 8192
    digest_bits: int = 64

    def __post_init__(self):
        if not _GEAR_WINDOW <= self.min_bytes <= self.max_bytes:
            raise PodiumError(f"chunks need {_GEAR_WINDOW} <= min_bytes <= max_bytes")
        if not (2 <= self.spacing <= 2**16 and 1 <= self.digest_bits <= 64):
            raise PodiumError("spacing must be 2 to 65536, and digest_bits 1 to 64")


def chunk_text(
    text: Column | str, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Collapse whitespace runs to single spaces and return the text's `chunks` and hex `text_sha256`."""

    @arrow_udf("chunks array<binary>, text_sha256 string")
    def split_into_chunks(texts: pa.Array) -> pa.Array:
        batch_slices = slice_text_batch(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [_chunk_texts(texts[s], chunking) for s in batch_slices]
        )

    return split_into_chunks(text)


def build_chunk_recipes(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return each document's ID, `text_sha256` and `recipe`. See `find_exact_duplicate_groups`.

    A recipe is the ordered list of chunk IDs. Each ID consists of a `digest` and a `variant`, which
    is 0 unless a byte comparison found a hash collision between different chunks.
    """
    digest = shiftrightunsigned(xxhash64("chunk"), 64 - chunking.digest_bits)
    chunked_df = docs.select(
        col(doc_id).alias("id"), chunk_text(text, chunking).alias("cut")
    )
    # Unlike posexplode, posexplode_outer adds no filter that would evaluate the chunking UDF twice.
    exploded_chunks = posexplode_outer("cut.chunks").alias("place", "chunk")
    chunks_df = chunked_df.select("id", "cut.text_sha256", exploded_chunks).withColumn(
        "digest", digest
    )

    contents_df = chunks_df.groupBy("digest").agg(
        sort_array(collect_set("chunk")).alias("contents")
    )
    collisions_df = contents_df.filter(size("contents") > 1)
    variants_df = stage(
        collisions_df.select("digest", posexplode("contents").alias("variant", "chunk"))
    )

    verified_df = chunks_df.join(
        broadcast_if_small(variants_df), ["digest", "chunk"], "left"
    )
    chunk_id = struct("digest", zeroifnull("variant").alias("variant"))
    ordered_chunks = sort_array(
        collect_set(struct("place", chunk_id.alias("identifier")))
    )
    recipes_df = verified_df.groupBy("id", "text_sha256").agg(
        ordered_chunks["identifier"].alias("recipe")
    )
    return recipes_df.select(col("id").alias(doc_id), "text_sha256", "recipe")


def find_exact_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return each document's ID, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    Null text is treated as empty. The document with the smallest ID in each group is kept. Rows
    with the same ID and text count as one document and produce one output row.
    """
    texts_df = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    recipes_df = stage(build_chunk_recipes(texts_df, doc_id="id", chunking=chunking))
    groups_df = recipes_df.groupBy("recipe").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    joined_df = recipes_df.join(
        stage(groups_df.filter(col("size") > 1)), "recipe", "left"
    )
    keep_id = coalesce("first", "id")
    return joined_df.select(
        col("id").alias(doc_id),
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _chunk_texts(texts: pa.Array, chunking: ChunkingConfig) -> pa.StructArray:
    data, offsets = _normalise_whitespace(texts)
    candidates = (
        np.flatnonzero(_compute_gear_hashes(data) < 2**16 // chunking.spacing) + 1
    ).tolist()
    candidates.append(len(data) + chunking.min_bytes)
    boundaries, chunk_offsets, digests = [0], [0], []
    for end in offsets[1:].tolist():
        digests.append(hashlib.sha256(data[boundaries[-1] : end]).hexdigest())
        # Emit at least one chunk per text so that empty texts also get a recipe.
        while boundaries[-1] < end or len(boundaries) - 1 == chunk_offsets[-1]:
            next_candidate = candidates[
                bisect_left(candidates, boundaries[-1] + chunking.min_bytes)
            ]
            boundaries.append(
                min(next_candidate, boundaries[-1] + chunking.max_bytes, end)
            )
        chunk_offsets.append(len(boundaries) - 1)
    chunks = to_binary_array(data, np.array(boundaries)).cast(pa.binary())
    columns = [pa.ListArray.from_arrays(chunk_offsets, chunks), pa.array(digests)]
    return pa.StructArray.from_arrays(columns, ["chunks", "text_sha256"])


def _normalise_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Collapse whitespace runs to single spaces and return the texts' bytes and offsets."""
    data, offsets = concat_texts(texts, terminator=b"")
    translated = np.frombuffer(data.translate(_WHITESPACE_TO_SPACE), np.uint8)
    is_space = translated == SPACE
    extra_spaces = np.setdiff1d(
        np.flatnonzero(is_space[1:] & is_space[:-1]) + 1, offsets
    )
    return np.delete(translated, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the Gear hash, h = 2h + gear[byte], at every byte by repeatedly doubling the window."""
    hashes, window = _GEAR_TABLE.take(data), 1
    while window < _GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes
