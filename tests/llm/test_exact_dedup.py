import hashlib
import random
import re
from collections import defaultdict

import pytest

from podium.errors import PodiumError
from podium.llm import queries, statements
from podium.llm.exact_dedup import (
    ChunkingConfig,
    build_chunk_recipes,
    chunk_text,
    find_exact_duplicate_groups,
)
from tests.helpers import connect_duckdb
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, random_text, sorted_tuples

SMALL_CHUNKS = {"min_bytes": 16, "spacing": 32, "max_bytes": 128}


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    a = random_text(rng, 900)
    b = random_text(rng, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "two words",
        a + b,
        b + a,
        a + a,
        a,
        a + ".",
        f" {a}",
        *[a] * 30,
    ]
    texts += [a.replace(" ", "\r\n\t"), EDGE_CASE_TEXTS[-1], "x" * 69_999]
    return [
        *enumerate(texts),
        (3, "one"),
        (3, "other"),
        (None, "one"),
        (None, "all alone"),
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(**SMALL_CHUNKS, digest_bits=2)]
)
def test_duplicate_groups_are_exact_despite_chunk_digest_collisions(
    spark, rows, chunking
):
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        ids_by_text[normalised(text)].add(doc_id)
    expected = [
        (
            doc_id,
            canonical_id,
            len(ids),
            doc_id == canonical_id,
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for canonical_id in [min(ids - {None}, default=None)]
        for doc_id in ids
    ]
    docs_df = documents(spark, rows, ["recipe", "digest", "kept", "id"])
    actual = find_exact_duplicate_groups(docs_df, chunking=chunking).collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_chunks_respect_size_limits_and_reconstruct_text(spark, rows):
    chunked_df = documents(spark, rows).select(
        "text", chunk_text("text", ChunkingConfig(**SMALL_CHUNKS))
    )
    for text, (chunks, _) in chunked_df.collect():
        assert b"".join(chunks) == normalised(text)
        assert (
            all(16 <= len(chunk) <= 128 for chunk in chunks[:-1])
            and len(chunks[-1]) <= 128
        )


def test_insertion_changes_only_nearby_chunks(spark):
    text = random_text(random.Random(4), 20_000)
    recipes = build_chunk_recipes(
        documents(spark, [(1, text), (2, f"a new start {text}")])
    ).collect()
    first, second = (set(row.recipe) for row in recipes)
    assert len(first) > 40 and len(first ^ second) <= 4


def test_handles_empty_input_and_rejects_invalid_chunk_size(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(PodiumError):
        ChunkingConfig(min_bytes=8)


def test_exact_duplicates_match_duckdb(spark, small_data):
    expected = connect_duckdb(small_data).sql(statements.EXACT_DUPLICATES).fetchall()
    assert sorted_tuples(
        queries.exact_duplicates(spark, small_data).collect()
    ) == sorted_tuples(expected)
