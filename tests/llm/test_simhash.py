import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from podium.llm import queries
from podium.llm.components import connected_components
from podium.llm.hamming import find_close_pairs, link_fingerprints
from podium.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import connect_duckdb, plan_nodes
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    random_text,
    sorted_tuples,
    tokenize_words,
)


def simhash(text):
    words = tokenize_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_hamming_components(values, radius):
    pairs = [
        (a, b) for a, b in combinations(set(values), 2) if (a ^ b).bit_count() <= radius
    ]
    return reference_components(values, pairs)


def reference_groups(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = reference_hamming_components([value for _, value in fingerprints], 2)
    rows_with_id = sorted(row for row in fingerprints if row[0] is not None)
    return [
        (
            doc_id,
            value,
            next(
                (
                    other_id
                    for other_id, other in rows_with_id
                    if other in groups[value]
                ),
                None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_clustered_fingerprints(rng, count):
    """Generate distinct fingerprints, most within a few bits of an earlier one."""
    values = [0, 2**64 - 1, 2**63]
    while len(set(values)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        neighbor = rng.choice(values) ^ flip_mask
        values.append(neighbor if rng.random() < 0.9 else rng.getrandbits(64))
    return list(set(values))


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30])
def test_find_close_pairs_matches_brute_force_per_bucket(radius):
    values = make_clustered_fingerprints(random.Random(radius), 400)
    values[1] = values[2]
    offsets = [0, 1, 3, 64, 128, 129, 390, 400]
    expected = [
        (a, b)
        for start, end in pairwise(offsets)
        for a, b in combinations(range(start, end), 2)
        if (values[a] ^ values[b]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(*find_close_pairs(to_signed_int64(values), np.array(offsets), radius))
        )
        == expected
    )


@pytest.mark.parametrize("radius, bucket_rows", [(2, 2048), (2, 40), (3, 100)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, bucket_rows):
    values = make_clustered_fingerprints(random.Random(1), 900)
    fingerprints_df = spark.createDataFrame(
        [[v] for v in to_signed_int64(values).tolist()], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, radius, bucket_rows).collect()
    actual = reference_components(values, [(a % 2**64, b % 2**64) for a, b in edges])
    assert actual == reference_hamming_components(values, radius)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(200)),
        *[(leaf, 5000) for leaf in range(1000, 1500)],
        (7000, 7000),
    ]
    component_by_node = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    label_sets = [
        {component_by_node[node] for node in nodes}
        for nodes in (range(200), [*range(1000, 1500), 5000])
    ]
    assert [len(labels) for labels in label_sets] == [1, 1]
    assert len(component_by_node) == 702 and len(set(component_by_node.values())) == 3


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    originals = [random_text(rng, 600) for _ in range(12)]
    edited = [f"{rng.choice(originals)} {random_text(rng, 2)}" for _ in range(60)]
    texts = [*EDGE_CASE_TEXTS, *edited, *originals, *[originals[0].upper()] * 40]
    return [
        *enumerate(texts),
        (3, "one"),
        (4, "another text"),
        (None, "one"),
        (None, "all alone"),
    ]


def test_near_duplicate_groups_match_all_pairs_reference(spark, rows):
    documents_df = documents(spark, rows, ["fingerprint", "component", "id"])
    groups = find_near_duplicate_groups(documents_df).collect()
    actual = [
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in groups
    ]
    assert sorted_tuples(actual) == sorted_tuples(reference_groups(rows))
    assert len({canonical_id for _, _, canonical_id in actual}) < len(
        {value for _, value, _ in actual}
    )


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows, without_broadcasts):
    deduplicated_df = drop_near_duplicates(documents(spark, rows, ["key", "row"]))
    assert plan_nodes(deduplicated_df).count("ShuffleExchange") == 2
    actual = deduplicated_df.collect()
    groups = reference_hamming_components([simhash(text) for _, text in rows], 2)
    first_row_by_group = {}
    for doc_id, text in rows:
        first_row_by_group.setdefault(
            min(groups[simhash(text)]), (doc_id, text, "key", "row")
        )
    assert sorted_tuples(actual) == sorted_tuples(first_row_by_group.values())


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference(spark, tiny_data):
    rows = (
        connect_duckdb(tiny_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in reference_groups(rows)
    ]
    assert sorted_tuples(
        queries.near_duplicates(spark, tiny_data).collect()
    ) == sorted_tuples(expected)
