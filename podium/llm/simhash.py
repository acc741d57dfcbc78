"""Near-duplicate detection by SimHash (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before any comparison, so a
large group of duplicates costs no more to compare than one document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, xxhash64
from xxhash import xxh64_intdigest

from podium.errors import PodiumError
from podium.llm.arrays import lengths_to_offsets, concat_ranges
from podium.llm.components import connected_components
from podium.llm.hamming import FINGERPRINT_BITS, link_fingerprints
from podium.llm.words import to_bytes_and_offsets, split_words, slice_text_batch
from podium.operators.ordering import top_n_per_group
from podium.session import stage

_SEED = 42
_BATCH_BYTES = 2**19


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words`
    consecutive words joined by spaces; a shorter text is one shingle. A bit is set if it is set
    in the XXH64 of over half the shingles, so a null or blank text has the fingerprint zero.
    """
    if shingle_words < 1:
        raise PodiumError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = slice_text_batch(texts, _BATCH_BYTES)
        hashed = (_hash_shingles(texts[part], shingle_words) for part in parts)
        return pa.array(
            np.concatenate([_majority_bits(*shingles) for shingles in hashed])
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of every row, including duplicate rows.

    Fingerprints within Hamming distance `radius` are linked, and `component_id` is the smallest id
    in the connected component. Null and blank texts have fingerprint zero and are linked normally.
    """
    fingerprint = simhash_fingerprint(text, shingle_words).alias("fingerprint")
    hashed = stage(docs.select(col(doc_id).alias("id"), fingerprint))
    edges = link_fingerprints(
        stage(hashed.select("fingerprint").distinct()), radius, bucket_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = hashed.join(components, "fingerprint", "left")
    members = stage(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = stage(
        members.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    labelled = members.join(component_ids, "component")
    return labelled.select(col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicate_groups` group.

    Rows are returned unchanged. Ties on id are broken by a hash of the text, then of the whole row.
    """
    # Cast the key to its stored type so that the join and the window below share one shuffle.
    id_type = docs.schema[doc_id].dataType.simpleString()
    key = struct(col(doc_id).isNull(), doc_id, xxhash64(text))
    key = key.cast(f"struct<is_null: boolean, id: {id_type}, tie: bigint>")
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    texts = keyed.select("key", col("row")[text].alias("text"))
    groups = find_near_duplicate_groups(texts, doc_id="key", **options)
    keep_keys = stage(
        groups.filter(col("key") == col("component_id")).select("key").distinct()
    )
    deduped = top_n_per_group(
        keyed, ["key"], [xxhash64(col("row").cast("string"))], 1, "repeat"
    )
    return deduped.join(keep_keys, "key", "left_semi").select("row.*")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    words = split_words(texts)
    data, word_offsets = to_bytes_and_offsets(words.spaced)
    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    start_idx = concat_ranges(words.offsets[:-1], counts)
    starts = word_offsets[start_idx]
    ends = word_offsets[start_idx + np.repeat(widths, counts)] - 1
    shingles = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(start_idx)
    )
    return hashes.view(np.int64), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    non_empty = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[non_empty]
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[non_empty] |= (2 * votes > counts[non_empty]).astype(
            np.int64
        ) << bit
    return fingerprints
