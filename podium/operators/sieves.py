"""Bloom filters that prune rows before the shuffle of a join or deduplication.

Only key hashes are shuffled. They are aggregated into a fixed-size Bloom filter, which is
broadcast. The filter can return false positives but never false negatives, and gives the same
result for all rows with the same key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from podium.operators.ordering import newest_per_key
from podium.session import materialize

SIEVE_WORDS = 2**19

# Up to this many rows, building a Bloom filter costs more than it saves.
FEW_ROWS = 50_000


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose `key` is in `lookup_df`. A large lookup may yield false positives."""
    if lookup_df.count() <= FEW_ROWS:
        keys_df = lookup_df.select(*[col(name).alias(f"wanted_{name}") for name in key])
        join_condition = [col(name).eqNullSafe(col(f"wanted_{name}")) for name in key]
        return rows.join(broadcast(keys_df), join_condition, "left_semi")
    # Align the key types first, because equal numbers of different types hash differently.
    cast_keys = [col(name).try_cast(rows.schema[name].dataType) for name in key]
    return _split_by_bloom_filter(
        rows, key, lookup_df.select(xxhash64(*cast_keys).alias("_hash"))
    )[0]


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible duplicates and rows whose key is known to be unique."""
    if rows.count() <= FEW_ROWS:
        return rows, rows.limit(0)
    hash_counts_df = rows.groupBy(xxhash64(*key).alias("_hash")).count()
    return _split_by_bloom_filter(rows, key, hash_counts_df.filter(col("count") > 1))


def newest_in_place(
    rows: DataFrame, key: Sequence[str], newest: Sequence[str]
) -> DataFrame:
    """Deduplicate stored rows like `newest_per_key`, shuffling only the possible duplicates."""
    candidates_df, unique_df = split_duplicate_candidates(rows, key)
    return newest_per_key(candidates_df, key, newest).union(unique_df)


def _split_by_bloom_filter(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key hash may be in `hashes` and definite non-matches."""
    word_index, mask = _bloom_word_and_mask(col("_hash"))
    bloom_filter_df = materialize(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_word_and_mask(xxhash64(*key))
    joined_df = rows.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        joined_df.filter(might_contain)[rows.columns],
        joined_df.filter(~might_contain)[rows.columns],
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index and the mask for its two bit positions."""
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    return pmod(shiftright(key_hash, 12), SIEVE_WORDS), first_bit.bitwiseOR(second_bit)
