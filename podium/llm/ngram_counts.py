"""Compute corpus-wide n-gram counts and join them back to the tokens.

The corpus is stored as blocks of whole documents. For each n-gram order, a block's distinct n-grams
and training counts are shuffled by hash range, and the totals are returned in the same order. Each
n-gram is shuffled once per block regardless of its frequency, which avoids skew. A request costs
nine bytes per distinct n-gram and a response one. Payloads are split and concatenated with
vectorised operations, so they stay cheap even when a huge corpus has so many ranges that each
payload holds only a few n-grams.

N-grams are identified by 64-bit hashes: among 10^12 distinct n-grams, about one in twenty million
collides with another and shares its count.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, zeroifnull
from pyspark.sql.types import ArrayType, StructType

from podium.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_start_mask
from podium.llm.parcels import (
    serialize_payloads,
    assign_hash_ranges,
    deserialize_payloads,
)
from podium.llm.words import (
    extend_hashes,
    build_hashed_vocabulary,
    split_words,
    slice_text_batch,
)
from podium.session import eager_shuffle_cleanup, stage

_START = np.uint64(0x5BD1E9955BD1E995)
_END = np.uint64(0xC6A4A7935BD1E995)
_BLOCK_SCHEMA = (
    "training array<boolean>, lengths array<bigint>, vocabulary binary, tokens binary,"
    " train_tokens bigint, train_documents bigint"
)
_REQUEST_SCHEMA = (
    "range bigint, block bigint, hashes binary, small binary, large binary"
)
_RESPONSE_SCHEMA = (
    "block bigint, range bigint, first_seen bigint, small binary, large binary"
)
_OVERFLOW_SENTINEL = 255


class Corpus(NamedTuple):
    """Staged token blocks, their n-gram counts, and training set statistics."""

    blocks: DataFrame
    counts: DataFrame
    train_tokens: int
    train_documents: int
    vocabulary_size: int


class TokenBlock:
    """A stored block decoded into a stream of token hashes, with an end token per document."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.offsets = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        self.documents = offsets_to_row_indices(self.offsets)
        self.tokens = _decompress_integers(row["vocabulary"][0])[
            _decompress_integers(row["tokens"][0]).view(np.int64)
        ]

    def preceding(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, truncated at the document start."""
        hashes = self.tokens
        for _ in range(1, order):
            hashes = extend_hashes(self.preceding(hashes, _START), self.tokens)
        return hashes

    def counts(self, responses: pa.Table, order: int, delete_own: bool) -> np.ndarray:
        """Return each token's n-gram training count, excluding its own document if `delete_own`."""
        payloads = responses.filter(responses["order"].to_numpy() == order).sort_by(
            "range"
        )
        hashes = self.ngrams(order)
        sort_indices = np.argsort(hashes)
        ngram_ids = np.cumsum(run_start_mask(hashes[sort_indices])) - 1
        totals = _decode_counts(payloads)[ngram_ids]
        if delete_own:
            sort_indices = np.sort(ngram_ids << 32 | sort_indices) & 0xFFFFFFFF
            doc_indices = self.documents[sort_indices]
            run_ids = (
                np.cumsum(run_start_mask(ngram_ids) | run_start_mask(doc_indices)) - 1
            )
            totals -= np.bincount(run_ids)[run_ids] * self.training[doc_indices]
        counts = np.empty_like(totals)
        counts[sort_indices] = totals
        return counts


def count_ngrams(docs: DataFrame, max_order: int, block_bytes: int) -> Corpus:
    """Count n-grams in the rows of `docs` (`id`, `text`, `training`) where `training` is true."""
    spark = docs.sparkSession
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "ids", ArrayType(docs.schema["id"].dataType)
    )
    packed = docs.mapInArrow(partial(_pack_blocks, block_bytes), schema)
    blocks = stage(packed.withColumn("block", monotonically_increasing_id()))
    agg_exprs = [
        zeroifnull(F.sum(name)) for name in ("train_tokens", "train_documents")
    ]
    block_count, train_tokens, train_documents = blocks.agg(
        count("*"), *agg_exprs
    ).first()

    # With as many hash ranges as blocks, a range holds no more n-grams than an average block.
    range_count = max(block_count, spark.sparkContext.defaultParallelism)
    responses_by_order = []
    for order in range(1, max_order + 1):
        requests = blocks.drop("ids").mapInArrow(
            partial(_build_count_requests, order, range_count), _REQUEST_SCHEMA
        )
        with eager_shuffle_cleanup(spark):
            responses = stage(
                requests.groupBy("range").applyInArrow(
                    _aggregate_range_counts, _RESPONSE_SCHEMA
                )
            )
        responses_by_order.append(responses.withColumn("order", lit(order)))
    vocabulary_size = (
        responses_by_order[0].agg(zeroifnull(F.sum("first_seen"))).first()[0]
    )
    counts = reduce(DataFrame.union, responses_by_order)
    return Corpus(blocks, counts, train_tokens, train_documents, vocabulary_size)


def map_blocks(
    corpus: Corpus,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each stored block row with its count responses and apply `func` to the pair."""
    cogrouped = corpus.blocks.groupBy("block").cogroup(corpus.counts.groupBy("block"))
    return cogrouped.applyInArrow(lambda row, responses: func(row, responses), schema)


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_text_batch(batch["text"], block_bytes):
            docs = batch[row_slice]
            words = split_words(docs["text"])
            vocabulary, tokens = build_hashed_vocabulary(words)
            is_training = docs["training"].to_numpy(zero_copy_only=False)
            lengths = np.diff(words.offsets) + 1
            yield pa.record_batch(
                {
                    "training": [is_training],
                    "lengths": [lengths],
                    "vocabulary": [_compress_integers(np.append(vocabulary, _END))],
                    "tokens": [
                        _compress_integers(
                            np.insert(tokens, words.offsets[1:], len(vocabulary))
                        )
                    ],
                    "train_tokens": [lengths[is_training].sum()],
                    "train_documents": [is_training.sum()],
                    "ids": pa.ListArray.from_arrays([0, len(docs)], docs["id"]),
                }
            )


def _build_count_requests(
    order: int, range_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one request per block and hash range, with its distinct n-grams and training counts."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = TokenBlock(row)
        hashes = block.ngrams(order)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        held_out_hashes, held_out_counts = np.unique(
            hashes[~block.training[block.documents]], return_counts=True
        )
        counts[np.searchsorted(unique_hashes, held_out_hashes)] -= held_out_counts
        ranges = assign_hash_ranges(unique_hashes, range_count)
        offsets = np.append(np.flatnonzero(run_start_mask(ranges)), len(ranges))
        request_columns = {
            "range": ranges[offsets[:-1]],
            "block": pa.repeat(row["block"][0], len(offsets) - 1),
            "hashes": serialize_payloads(unique_hashes, offsets),
        }
        yield pa.record_batch(request_columns | _encode_counts(counts, offsets))


def _aggregate_range_counts(parcels: pa.Table) -> pa.Table:
    """Sum the counts in one hash range and return the totals for each request's n-grams."""
    requested_hashes, offsets = deserialize_payloads(parcels["hashes"], np.uint64)
    _, ngram_ids = np.unique(requested_hashes, return_inverse=True)
    totals = np.bincount(ngram_ids, _decode_counts(parcels)).astype(np.int64)
    distinct_counts = np.zeros(len(parcels), np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    response_columns = {
        "block": parcels["block"],
        "range": parcels["range"],
        "first_seen": distinct_counts,
    }
    return pa.table(response_columns | _encode_counts(totals[ngram_ids], offsets))


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count as one byte in `small`, storing the rare overflow values in `large`."""
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_SENTINEL)
    return {
        "small": serialize_payloads(
            np.minimum(counts, _OVERFLOW_SENTINEL).astype(np.uint8), offsets
        ),
        "large": serialize_payloads(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _decode_counts(parcels: pa.Table) -> np.ndarray:
    counts = deserialize_payloads(parcels["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _OVERFLOW_SENTINEL] = deserialize_payloads(
        parcels["large"], np.int64
    )[0]
    return counts


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress integers as byte planes, omitting unused high-order bytes."""
    byte_width = max(1, -(-int(values.max()).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_integers(compressed: pa.BinaryScalar) -> np.ndarray:
    packed = compressed.as_py()
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for i, plane in enumerate(planes):
        value_bytes[:, i] = plane
    return value_bytes.view("<u8").ravel()
