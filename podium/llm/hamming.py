"""Link all 64-bit fingerprints within a Hamming radius using bucketed, bit-sliced comparison.

The bits are partitioned into radius + 1 bands. Two fingerprints within the radius match on at least
one band, so they share the bucket for that band's value. Oversized buckets are split recursively by
partitioning the remaining bits the same way, which bounds bucket size without losing any edges.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    size,
    sort_array,
)

from podium.errors import PodiumError
from podium.llm.arrays import (
    flatten,
    offsets_to_row_indices,
    concat_ranges,
    slice_by_size,
)
from podium.session import broadcast_if_small, stage

FINGERPRINT_BITS = 64
_ALL_LANES_MASK = np.uint64(2**FINGERPRINT_BITS - 1)
_PLANES_PER_CHECK = 8
_FINGERPRINT_BATCH_SIZE = 2**14


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int = 2048
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values within `radius`.

    Each bucket emits one star graph per connected component, which gives the same connectivity as
    emitting every close pair. `max_bucket_rows` limits the number of fingerprints compared at once
    and does not affect the resulting components.
    """
    if not 0 <= radius < FINGERPRINT_BITS or max_bucket_rows < 2**radius:
        raise PodiumError(
            "the radius must be 0 to 63, and a bucket must hold 2 ** radius rows"
        )
    pending_df = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask"))
    bucket_keys, masks, finished_dfs = ["mask", "value"], {0}, []
    while masks:
        extended_masks = {mask: _extend_mask(mask, radius) for mask in masks}
        mask_lookup = map_from_arrays(
            _to_long_array(extended_masks),
            array(*map(_to_long_array, extended_masks.values())),
        )
        bucketed_df = pending_df.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn(
            "value", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_df = stage(
            bucketed_df.groupBy(bucket_keys)
            .count()
            .filter(col("count") > max_bucket_rows)
        )
        masks = {
            row.mask % 2**FINGERPRINT_BITS
            for row in oversized_df.select("mask").distinct().collect()
        }
        if masks:
            oversized_df = broadcast_if_small(oversized_df)
            pending_df = stage(bucketed_df.join(oversized_df, bucket_keys, "left_semi"))
            bucketed_df = bucketed_df.join(oversized_df, bucket_keys, "left_anti")
        finished_dfs.append(bucketed_df)

    buckets = (
        reduce(DataFrame.unionByName, finished_dfs)
        .repartition(*bucket_keys)
        .groupBy(bucket_keys)
    )
    members_df = buckets.agg(sort_array(collect_list("fingerprint")).alias("members"))
    candidates_df = members_df.filter(size("members") > 1).select("members")
    return candidates_df.mapInArrow(
        partial(_link_buckets, radius), "a bigint, b bigint"
    )


def find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs within `radius` in each bucket defined by `offsets`.

    A probe compares one fingerprint with a block of 64 later ones, one per bit lane. Distances
    accumulate in vertical counters, initialised to overflow when the radius is exceeded. A
    carry-save adder processes two bit planes per step, and a probe stops once all lanes overflow.
    """
    planes = to_bit_planes(fingerprints)
    rows, blocks, active_lanes = _build_probes(offsets)
    queries = fingerprints[rows].view(np.int64)
    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full_like(active_lanes, _ALL_LANES_MASK if initial_count >> i & 1 else 0)
        for i in range(counter_bits)
    ]
    for bit in range(0, FINGERPRINT_BITS, 2):
        x, y = (
            planes[i][blocks] ^ (-(queries >> i & 1)).view(np.uint64)
            for i in (bit, bit + 1)
        )
        partial_sum = counters[0] ^ x
        carry = (counters[0] & x) | (partial_sum & y)
        counters[0] = partial_sum ^ y
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        active_lanes &= ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active_probes = np.flatnonzero(active_lanes)
            rows, blocks, queries, active_lanes, *counters = (
                values[active_probes]
                for values in (rows, blocks, queries, active_lanes, *counters)
            )
    probes, lanes = np.nonzero(_unpack_bits(active_lanes))
    return rows[probes], blocks[probes] * FINGERPRINT_BITS + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: `planes[i][j]` holds bit `i` of the 64 fingerprints in block `j`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _build_probes(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each row with every block containing later rows of its bucket, plus their lane mask."""
    ends = offsets[1:][offsets_to_row_indices(offsets)]
    starts = np.arange(1, len(ends) + 1)
    block_counts = np.where(
        starts < ends,
        (ends - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    rows = np.repeat(starts - 1, block_counts)
    blocks = concat_ranges(starts // FINGERPRINT_BITS, block_counts)
    skip_low = np.maximum(starts[rows] - blocks * FINGERPRINT_BITS, 0).astype(np.uint64)
    skip_high = np.maximum((blocks + 1) * FINGERPRINT_BITS - ends[rows], 0).astype(
        np.uint64
    )
    return rows, blocks, (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        for batch_slice in slice_by_size(
            buckets.value_lengths().to_numpy(), _FINGERPRINT_BATCH_SIZE
        ):
            fingerprints, offsets = flatten(buckets[batch_slice])
            roots = _find_component_roots(
                len(fingerprints), *find_close_pairs(fingerprints, offsets, radius)
            )
            leaves = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": fingerprints[roots[leaves]], "b": fingerprints[leaves]}
            )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Partition the mask's unset bits into `radius + 1` bands and return one extended mask per band."""
    unset_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return [mask | sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _to_long_array(masks) -> Column:
    return lit(np.array(list(masks), np.uint64).view(np.int64))
