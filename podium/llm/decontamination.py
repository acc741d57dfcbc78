"""Detect and remove benchmark contamination in training documents using a per-shard FM-index.

Each task splits its documents into shards, indexes each shard's words, runs a backward search for
all benchmark windows, and merges the matches into spans. Words are compared exactly, not by hash.
Documents are never shuffled, so neither duplicates nor common passages can cause task skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    octet_length,
    struct,
    substring,
    when,
    zip_with,
)

from podium.errors import PodiumError
from podium.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from podium.llm.fm_index import FmIndex
from podium.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    concat_texts,
    split_words,
    slice_text_batch,
)
from podium.operators.ordering import with_running_totals
from podium.session import stage

_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_HITS_SCHEMA = f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, items: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    max_words_per_hit: int = 20,
    shard_bytes: int = 4 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `items`, `spans` and `contaminated` to every row of `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any `window` consecutive words of a benchmark item; a shorter item forms a single window, and
    an item with no words has none. Each document word inside a matching window counts as a hit. A
    document is contaminated if it averages at least one hit per `max_words_per_hit` words. Null and
    empty documents are never contaminated.

    `items` holds the sorted, distinct IDs of the matched items as strings; a null ID becomes "".
    `spans` holds the runs of matched words, with zero-based word and character offsets.
    Duplicate documents each keep their row; duplicate items count once.

    The benchmark is broadcast in blocks of about `block_bytes`, each requiring one pass over the
    documents. `shard_bytes` limits the size of each index. Neither setting affects the results.
    """
    if window < 1:
        raise PodiumError("a window needs at least one word")
    empty_hits = struct(lit(0), array(), array()).cast(_HITS_SCHEMA)
    hits_df = docs.select(struct("*").alias("row"), empty_hits.alias("hits"))
    items_df = benchmark.select(
        coalesce(col(item_id).cast("string"), lit("")).alias("item"),
        coalesce(item_text, lit("")).alias("text"),
    )
    for block_index, block in enumerate(_split_into_blocks(items_df, block_bytes)):
        windows = docs.sparkSession.sparkContext.broadcast(
            _build_windows(block, window)
        )
        search_udf = _make_search_udf(windows, shard_bytes)
        hits_df = stage(hits_df) if block_index else hits_df
        hits_df = hits_df.withColumn("hits", search_udf(col("row")[text], "hits"))

    n_hit = aggregate(
        "hits.spans.n_words", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    result_cols = {
        "n_words": col("hits.n_words"),
        "n_hit": n_hit,
        "items": array_sort(array_distinct("hits.items")),
        "spans": col("hits.spans"),
        "contaminated": (n_hit > 0)
        & (n_hit * max_words_per_hit >= col("hits.n_words")),
    }
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    return hits_df.select(
        *input_cols, *[column.alias(name) for name, column in result_cols.items()]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    wrapped_df = docs.select(struct("*").alias("document"), col(text).alias("text"))
    annotated_df = find_contamination(wrapped_df, benchmark, **options)
    return annotated_df.filter(~col("contaminated")).select("document.*")


def remove_spans(text: str = "text", spans: str = "spans") -> Column:
    """Remove the spans reported by `find_contamination` from the text. Null text stays null."""
    starts = concat(array(lit(0)), col(spans)["end"])
    ends = concat(col(spans)["start"], array(length(text)))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(col(text).isNotNull(), array_join(clean_segments, ""))


def _split_into_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield benchmark items in blocks that may exceed `block_bytes` by less than one item."""
    item_bytes = octet_length("item") + octet_length("text") + 1
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items_df.toArrow()
        return
    totals_df = with_running_totals(
        items_df.distinct(), [], ["item", "text"], {"bytes": item_bytes}
    )
    block_col = floor(col("bytes_before") / block_bytes)
    blocks_df = stage(totals_df.select("item", "text", block_col.alias("block")))
    for block_index in range(blocks_df.agg(F.max("block")).first()[0] + 1):
        if len(block := blocks_df.filter(col("block") == block_index).toArrow()):
            yield block


def _build_windows(items: pa.Table, window: int) -> dict:
    """Build the items' sliding windows as end offsets and lengths in a stream of word IDs."""
    words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    encoded = words.spaced.dictionary_encode()
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, window)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    return {
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy(),
        "ends": concat_ranges(words.offsets[:-1] + lengths, window_counts),
        "lengths": np.repeat(lengths, window_counts),
        "items": offsets_to_row_indices(lengths_to_offsets(window_counts)),
        "item_ids": items["item"].combine_chunks(),
    }


def _make_search_udf(windows: Broadcast, shard_bytes: int) -> Callable[..., Column]:
    @arrow_udf(_HITS_SCHEMA)
    def search_shards(texts: pa.Array, prev_hits: pa.Array) -> pa.Array:
        shard_slices = slice_text_batch(texts, shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts[s], prev_hits[s], windows.value) for s in shard_slices]
        )

    return search_shards


def _search_shard(
    texts: pa.Array, prev_hits: pa.StructArray, windows: dict
) -> pa.StructArray:
    """Search one shard and merge the matches with the hits from previous benchmark blocks."""
    words = split_words(texts, NON_ALPHANUMERIC)
    encoded = words.spaced.dictionary_encode()
    doc_indices = np.arange(len(texts))
    # A unique terminator per document keeps matches and suffix-sort ties from crossing documents.
    terminators = len(encoded.dictionary) + doc_indices
    index = FmIndex(
        np.insert(encoded.indices.to_numpy(), words.offsets[1:], terminators)
    )
    doc_starts = words.offsets[:-1] + doc_indices

    symbols = (
        pc.index_in(windows["vocabulary"], encoded.dictionary).fill_null(-1).to_numpy()
    )
    rows, counts = index.search(
        symbols[windows["words"]], windows["ends"], windows["lengths"]
    )
    matched_windows = np.flatnonzero(counts)
    # Items may share a phrase, so deduplicate to locate each phrase only once.
    phrase_keys = np.stack([rows, counts, windows["lengths"]])[:, matched_windows]
    (rows, counts, lengths), phrase_ids = np.unique(
        phrase_keys, axis=1, return_inverse=True
    )
    starts = index.locate(concat_ranges(rows, counts))

    match_docs = np.searchsorted(doc_starts, starts, "right") - 1
    phrase_docs = pa.table(
        {
            "phrase": offsets_to_row_indices(lengths_to_offsets(counts)),
            "document": match_docs,
        }
    )
    item_ids = windows["item_ids"].take(windows["items"][matched_windows])
    items = _collect_matched_items(
        phrase_docs,
        pa.table({"phrase": phrase_ids, "item": item_ids}),
        prev_hits.field("items"),
    )

    prev_spans = prev_hits.field("spans")
    first_words, span_lengths = (
        field.to_numpy() for field in prev_spans.flatten().flatten()[:2]
    )
    prev_starts = doc_starts[prev_spans.value_parent_indices().to_numpy()] + first_words
    starts, span_lengths = _merge_intervals(
        np.append(starts, prev_starts),
        np.append(np.repeat(lengths, counts), span_lengths),
    )
    spans = _intervals_to_spans(texts, words, doc_starts, starts, span_lengths)
    columns = [pa.array(np.diff(words.offsets)), spans, items]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])


def _collect_matched_items(
    phrase_docs: pa.Table, phrase_items: pa.Table, prev_items: pa.ListArray
) -> pa.ListArray:
    """Join documents to items on phrase and list each document's distinct items, including `prev_items`."""
    phrase_docs, phrase_items = (
        pairs.group_by(pairs.column_names).aggregate([])
        for pairs in (phrase_docs, phrase_items)
    )
    new_pairs = phrase_docs.join(phrase_items, "phrase", use_threads=False).select(
        ["document", "item"]
    )
    prev_pairs = pa.table(
        [prev_items.value_parent_indices(), prev_items.flatten()],
        schema=new_pairs.schema,
    )
    pairs = (
        pa.concat_tables([new_pairs, prev_pairs])
        .group_by(new_pairs.column_names)
        .aggregate([])
    )
    pairs = pairs.sort_by("document")
    return build_list_array(
        pairs["item"].combine_chunks(), pairs["document"].to_numpy(), len(prev_items)
    )


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)] - starts[is_run_start]


def _intervals_to_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    doc_starts: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.ListArray:
    """Convert intervals in the shard's token stream to per-document word and character offsets."""
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    first_word = starts - doc_indices
    last_word = starts - doc_indices + lengths - 1
    data, text_offsets = concat_texts(texts)
    continuation_bytes = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80)
    last_word_bytes = pc.binary_length(words.spaced.take(last_word)).to_numpy() - 1
    byte_offsets = np.stack(
        [
            text_offsets[doc_indices],
            words.starts[first_word],
            words.starts[last_word] + last_word_bytes,
        ]
    )
    doc_offset, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    columns = [
        starts - doc_starts[doc_indices],
        lengths,
        start - doc_offset,
        end - doc_offset,
    ]
    spans = pa.StructArray.from_arrays(
        columns, ["first_word", "n_words", "start", "end"]
    )
    return build_list_array(spans, doc_indices, len(texts))
