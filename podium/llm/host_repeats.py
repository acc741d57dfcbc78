"""Find long substrings shared by distinct pages of a host using suffix arrays.

Each shard concatenates its pages' token streams and sorts the suffixes, which is enough for most
hosts. For hosts with several shards, each shard also range-partitions the 64-bit hashes of its
suffixes' distinct prefixes, and the task for each range reports which ones occur in another shard.
A passage is shuffled once per shard however often it repeats, and no cross-shard repeat is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from podium.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)
from podium.llm.host_shards import Shard, map_shards, list_shard_pages
from podium.llm.parcels import (
    serialize_payloads,
    assign_hash_ranges,
    deserialize_payloads,
)
from podium.llm.suffixes import sort_suffixes
from podium.llm.words import extend_hashes, build_hashed_vocabulary, split_words
from podium.session import broadcast_if_small, local_table, stage

# The hashes are about four times the size of the compressed text, so shuffle them in four rounds.
_NUM_ROUNDS = 4
_REQUEST_SCHEMA = "host string, range bigint, shard bigint, hashes binary"
_RESPONSE_SCHEMA = "shard bigint, range bigint, shared binary"
_COVERAGE_SCHEMA = (
    "host string, version binary, box bigint, marks tinyint, blocks array<int>,"
    " words bigint, covered bigint"
)


class _TokenStream:
    """The concatenated tokens of a shard's pages, excluding the duplicates listed in `copies`.

    Each block's words are enclosed by two tokens identifying its container (`box`). Each page ends
    in a unique terminator.
    """

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.shard = shard = Shard(row)
        page_indices = offsets_to_row_indices(shard.offsets)
        self.blocks = np.flatnonzero(
            ~np.isin(page_indices, row["copies"][0].as_py() or [])
        )
        words = split_words(shard.texts.take(self.blocks), lower=False)
        vocabulary, word_symbols = build_hashed_vocabulary(words)
        boxes, box_symbols = np.unique(shard.boxes[self.blocks], return_inverse=True)
        self._hashes = np.concatenate(
            [vocabulary, boxes.view(np.uint64), np.zeros(1, np.uint64)]
        )

        block_shifts = 2 * np.arange(len(self.blocks)) + page_indices[self.blocks]
        open_positions = words.offsets[:-1] + block_shifts
        close_positions = words.offsets[1:] + block_shifts + 1
        self.word_blocks = offsets_to_row_indices(words.offsets)
        self.word_places = (
            np.arange(len(word_symbols)) + block_shifts[self.word_blocks] + 1
        )

        # Positions that are not overwritten below become the page terminators.
        terminator_base = len(vocabulary) + len(boxes)
        page_count = len(shard.offsets) - 1
        self.symbols = terminator_base + np.arange(
            len(word_symbols) + 2 * len(block_shifts) + page_count
        )
        self.symbols[self.word_places] = word_symbols
        self.symbols[open_positions] = self.symbols[close_positions] = (
            len(vocabulary) + box_symbols
        )
        self.pages_before = lengths_to_offsets(self.symbols >= terminator_base)

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every `length`-token window that fits within a page."""
        token_hashes = self._hashes.take(self.symbols, mode="clip")
        num_windows = max(len(token_hashes) - length + 1, 0)
        hashes = reduce(
            extend_hashes, (token_hashes[i : i + num_windows] for i in range(length))
        )
        starts = np.flatnonzero(
            self.pages_before[length:] == self.pages_before[:num_windows]
        )
        return starts, hashes[starts]


def compute_repeat_coverage(shards: DataFrame, min_tokens: int) -> DataFrame:
    """Compute and materialise repeat coverage per `host`, page `version`, `box` and `marks`.

    Each row holds the positions of its `blocks` within the page, their word count (`words`), and
    the number of words `covered` by repeats of at least `min_tokens` anywhere on the host.
    """
    annotated_df = shards.drop("id", "url").join(
        broadcast_if_small(_find_duplicate_pages(shards)), "shard", "left"
    )
    multi_shard_df = annotated_df.filter(col("shards") > 1)
    response_dfs = [local_table(shards.sparkSession, [], _RESPONSE_SCHEMA)]
    for round_index in range(0 if multi_shard_df.isEmpty() else _NUM_ROUNDS):
        requests_df = multi_shard_df.mapInArrow(
            partial(_build_prefix_requests, min_tokens, round_index), _REQUEST_SCHEMA
        )
        response_dfs.append(
            stage(
                requests_df.groupBy("host", "range").applyInArrow(
                    _find_shared_prefixes, _RESPONSE_SCHEMA
                )
            )
        )
    coverage_fn = partial(_compute_shard_coverage, min_tokens)
    return stage(
        map_shards(
            annotated_df,
            reduce(DataFrame.union, response_dfs),
            coverage_fn,
            _COVERAGE_SCHEMA,
        )
    )


def find_repeated_tokens(
    symbols: np.ndarray,
    page_indices: np.ndarray,
    min_tokens: int,
    cross_shard_starts: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask of tokens in substrings of at least `min_tokens` shared by distinct pages.

    `page_indices` maps each token to its page, and every page must end in a unique terminator. A
    longer repeat is the union of its `min_tokens`-long substrings, so suffixes only need sorting to
    that depth. `cross_shard_starts` lists the suffixes whose prefix also occurs outside this stream.
    """
    suffix_array, rank = sort_suffixes(symbols, min_tokens)
    is_run_start = run_start_mask(rank[suffix_array])
    sorted_pages = page_indices[suffix_array]
    run_starts = np.flatnonzero(is_run_start)
    is_shared = np.minimum.reduceat(sorted_pages, run_starts) < np.maximum.reduceat(
        sorted_pages, run_starts
    )
    starts = suffix_array[is_shared[np.cumsum(is_run_start) - 1]]
    starts = (
        starts if cross_shard_starts is None else np.append(starts, cross_shard_starts)
    )
    repeat_ends = np.zeros(len(symbols), np.int64)
    repeat_ends[starts] = starts + min_tokens
    return np.maximum.accumulate(repeat_ends) > np.arange(len(symbols))


def _find_duplicate_pages(shards: DataFrame) -> DataFrame:
    """List, per shard, all but the first page of each version so duplicates do not count as repeats."""
    pages_df = list_shard_pages(shards).withColumn("place", struct("shard", "page"))
    agg_exprs = [F.min("place").alias("first"), count("*").alias("pages")]
    versions_df = pages_df.groupBy("version").agg(*agg_exprs)
    duplicate_versions_df = broadcast_if_small(
        stage(versions_df.filter(col("pages") > 1))
    )
    duplicates_df = pages_df.join(duplicate_versions_df, "version").filter(
        col("place") != col("first")
    )
    return stage(
        duplicates_df.groupBy("shard").agg(collect_list("page").alias("copies"))
    )


def _build_prefix_requests(
    min_tokens: int, turn: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request of distinct prefix hashes per shard and hash range for round `turn`.

    Each round has as many hash ranges as the host has shards.
    """
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        _, hashes = _TokenStream(row).prefixes(min_tokens)
        num_shards = row["shards"][0].as_py()
        request_hashes = np.sort(
            hashes[assign_hash_ranges(hashes, _NUM_ROUNDS) == turn]
        )
        request_hashes = request_hashes[run_start_mask(request_hashes)]
        ranges = assign_hash_ranges(request_hashes, _NUM_ROUNDS * num_shards)
        starts = np.flatnonzero(run_start_mask(ranges))
        yield pa.record_batch(
            {
                "host": pa.repeat(row["host"][0], len(starts)),
                "range": ranges[starts],
                "shard": pa.repeat(row["shard"][0], len(starts)),
                "hashes": serialize_payloads(
                    request_hashes, np.append(starts, len(request_hashes))
                ),
            }
        )


def _find_shared_prefixes(parcels: pa.Table) -> pa.Table:
    """For each request in a hash range, flag the prefixes that also occur in another request."""
    request_hashes, offsets = deserialize_payloads(parcels["hashes"], np.uint64)
    _, inverse, shard_counts = np.unique(
        request_hashes, return_inverse=True, return_counts=True
    )
    shared_masks = serialize_payloads(shard_counts[inverse] > 1, offsets)
    return pa.table(
        {"shard": parcels["shard"], "range": parcels["range"], "shared": shared_masks}
    )


def _compute_shard_coverage(
    min_tokens: int, row: pa.Table, answers: pa.Table
) -> pa.Table:
    stream = _TokenStream(row)
    cross_shard_starts = None
    if len(answers):
        starts, hashes = stream.prefixes(min_tokens)
        is_shared, _ = deserialize_payloads(
            answers.sort_by("range")["shared"], np.bool_
        )
        cross_shard_starts = starts[
            is_shared[np.unique(hashes, return_inverse=True)[1]]
        ]
    is_covered = find_repeated_tokens(
        stream.symbols, stream.pages_before[:-1], min_tokens, cross_shard_starts
    )
    return _aggregate_coverage(row, stream, is_covered[stream.word_places])


def _aggregate_coverage(
    row: pa.Table, stream: _TokenStream, is_covered: np.ndarray
) -> pa.Table:
    """Group blocks by page, box and marks, and count the total and covered words in each group."""
    shard, blocks = stream.shard, stream.blocks
    group_keys = np.stack(
        [offsets_to_row_indices(shard.offsets), shard.boxes, shard.marks]
    )[:, blocks]
    (pages, boxes, marks), group_ids = np.unique(
        group_keys, axis=1, return_inverse=True
    )
    block_positions = blocks - shard.offsets[group_keys[0]]
    sort_order = np.argsort(group_ids, stable=True)
    word_group_ids = group_ids[stream.word_blocks]
    return pa.table(
        {
            "host": pa.repeat(row["host"][0], len(pages)),
            "version": row["version"][0].values.take(pages),
            "box": boxes,
            "marks": marks.astype(np.int8),
            "blocks": build_list_array(
                block_positions[sort_order].astype(np.int32),
                group_ids[sort_order],
                len(pages),
            ),
            "words": np.bincount(word_group_ids, minlength=len(pages)),
            "covered": np.bincount(word_group_ids[is_covered], minlength=len(pages)),
        }
    )
