import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm import queries, statements
from podium.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from podium.llm.fm_index import FmIndex
from podium.llm.suffixes import sort_suffixes
from tests.helpers import connect_duckdb, plan_nodes
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sorted_tuples,
    tokenize_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STREAMS = st.lists(st.integers(0, 3), max_size=150)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def reference_hits(text, items):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) - width + 1 if width else 0):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None, database=None)
@given(STREAMS, st.integers(2, 9))
def test_sort_suffixes_with_and_without_depth_limit(stream, depth):
    suffix_array, _ = sort_suffixes(np.array(stream, int))
    assert suffix_array.tolist() == sorted(range(len(stream)), key=lambda i: stream[i:])
    prefixes = [stream[i : i + depth] for i in range(len(stream))]
    _, ranks = sort_suffixes(np.array(stream, int), depth)
    assert ranks.tolist() == [sorted(prefixes).index(prefix) + 1 for prefix in prefixes]


@settings(deadline=None, database=None)
@given(
    STREAMS, st.lists(st.integers(-1, 3), min_size=1, max_size=4), st.integers(1, 40)
)
def test_fm_index_locates_all_occurrences(stream, phrase, sample_step):
    index = FmIndex(np.array([*stream, 4]), sample_step)
    size = np.array([len(phrase)])
    (first_row,), (count,) = index.search(np.array(phrase), size, size)
    expected = [i for i in range(len(stream)) if stream[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 700, "block_bytes": 300}])
def test_hits_match_reference_regardless_of_shard_and_block_size(spark, options):
    rng = random.Random(7)
    long_words = random_text(rng, 40).split()
    short_text = random_text(rng, 20)
    items = [
        (2, " ".join(long_words)),
        (10, " ".join(long_words[20:])),
        (10, short_text),
        (3, "two, words"),
    ]
    items += [(4, None), (5, "?!"), (None, "東京　競馬 場"), (6, "w5 w6"), (6, "w5 w6")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_words[:12]),
        " ".join(long_words[12:19]),
        "-".join(long_words).upper(),
    ]
    texts += [f"{' '.join(long_words[:13])} {'x ' * padding}" for padding in (247, 248)]
    texts += [f"é {short_text} {' '.join(long_words[25:])}; ü {short_text}"]
    rows = [*enumerate(texts), (4, texts[4]), (None, short_text)]
    docs_df = documents(spark, rows, ["hits", "row", "spans"])
    actual = find_contamination(
        docs_df, make_benchmark_df(spark, items), **options
    ).collect()
    assert sorted_tuples(row[:4] for row in actual) == sorted_tuples(
        (*r, "hits", "row") for r in rows
    )
    for row in actual:
        hit_positions = [
            span.first_word + i for span in row.spans for i in range(span.n_words)
        ]
        assert (
            row.n_words,
            hit_positions,
            row["items"],
            row.contaminated,
        ) == reference_hits(row.text, items)
        assert row.n_hit == len(hit_positions)
        for first_word, n_words, start, end in row.spans:
            assert (
                tokenize_words(row.text[start:end], WORD_PATTERN)
                == tokenize_words(row.text, WORD_PATTERN)[first_word:][:n_words]
            )


def test_spans_are_merged_and_removed(spark):
    rows = [(1, "Größe: A b, c d! 🐎 and a B."), (2, None), (3, "clean")]
    benchmark_df = make_benchmark_df(spark, [(1, "a b"), (2, "c d")])
    contamination_df = find_contamination(documents(spark, rows), benchmark_df)
    cleaned = contamination_df.select("doc_id", remove_spans()).collect()
    assert sorted_tuples(cleaned) == [(1, "Größe: ! 🐎 and ."), (2, None), (3, "clean")]


def test_drops_only_contaminated_rows_without_shuffle(spark):
    rows = [(1, "a b"), (2, "a b" + " c" * 39), (3, None), (3, None)]
    docs_df = documents(spark, rows, ["contaminated"])
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "a b")]))
    assert sorted_tuples(clean_df.collect()) == [
        (*row, "contaminated") for row in rows[1:]
    ]
    nodes = plan_nodes(clean_df)
    assert nodes.count("ArrowEvalPython") == 1 and "ShuffleExchange" not in nodes


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    (row,) = find_contamination(
        documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
    ).collect()
    assert row[2:] == (1, 0, [], [], False)
    null_text_df = documents(spark, [(1, None)])
    assert (
        find_contamination(null_text_df, make_benchmark_df(spark, [(1, "a")]))
        .first()
        .n_words
        == 0
    )


def test_benchmark_contamination_matches_duckdb(spark, small_data):
    expected = (
        connect_duckdb(small_data).sql(statements.BENCHMARK_CONTAMINATION).fetchall()
    )
    actual = queries.benchmark_contamination(spark, small_data).collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert any(row.contaminated for row in actual)
