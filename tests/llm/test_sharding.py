import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from podium.errors import PodiumError
from podium.llm import queries
from podium.llm.sharding import assign_shards
from tests.helpers import connect_duckdb
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_no_python,
    documents,
    sorted_tuples,
)


def make_doc_ids_df(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_balanced(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_assignment_follows_hash_ring_and_skips_only_full_shards(spark):
    n_shards = 5
    virtual_nodes = 6
    ring_size = 4096
    n_rows = 1003

    def hash_to_ring(n_ids, *salt):
        hash_col = xxhash64(*map(lit, salt), "id", lit(0))
        return sorted(
            spark.range(n_ids)
            .select(pmod(hash_col, ring_size), hash_col, "id")
            .collect()
        )

    nodes = hash_to_ring(n_shards * virtual_nodes, "node")
    keys = hash_to_ring(n_rows)
    shard_by_node = [node.id // virtual_nodes for node in nodes]
    initial_nodes = [
        sum(node[0] < key[0] for node in nodes) % len(nodes) for key in keys
    ]

    # Reference implementation: move overflow clockwise until every shard is within capacity.
    node_loads = Counter(initial_nodes)
    while True:
        free_capacity = {
            shard: n_rows // n_shards + (shard < n_rows % n_shards)
            for shard in range(n_shards)
        }
        overflow = {}
        for node, shard in enumerate(shard_by_node):
            overflow[node] = max(node_loads[node] - free_capacity[shard], 0)
            node_loads[node] -= overflow[node]
            free_capacity[shard] -= node_loads[node]
        if not any(overflow.values()):
            break
        for node, excess in overflow.items():
            successors = (i % len(nodes) for i in range(node, node + len(nodes)))
            node_loads[
                next(i for i in successors if free_capacity[shard_by_node[i]])
            ] += excess

    sharded_df = assign_shards(
        make_doc_ids_df(spark, n_rows),
        n_shards,
        virtual_nodes=virtual_nodes,
        positions=ring_size,
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in sharded_df.collect()}
    slot_nodes = [node for node in range(len(nodes)) for _ in range(node_loads[node])]
    rotations = [slot_nodes[i:] + slot_nodes[:i] for i in range(n_rows)]
    expected_nodes = min(
        rotations,
        key=lambda rotation: sum(
            (dst - src) % len(nodes) for dst, src in zip(rotation, initial_nodes)
        ),
    )
    assert [shard_by_doc_id[key.id] for key in keys] == [
        shard_by_node[node] for node in expected_nodes
    ]


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        assign_shards(make_doc_ids_df(spark, 40_000), n_shards).collect()
        for n_shards in (20, 21)
    )
    assert_balanced(before, 20)
    assert_balanced(after, 21)
    reassigned = {row[:2] for row in after} - {row[:2] for row in before}
    assert 1 / 21 - 0.001 < len(reassigned) / 40_000 < 0.15


def test_hot_key_spans_multiple_shards_and_most_other_keys_stay_colocated(
    spark, many_ranges
):
    skewed_df = make_doc_ids_df(spark, 3000).selectExpr(
        "doc_id", "if(doc_id < 1000, -1, doc_id div 4) AS topic"
    )
    assignments = assign_shards(skewed_df, 8, key="topic", virtual_nodes=8).collect()
    assert_balanced(assignments, 8)
    shards_per_topic = Counter(
        topic for topic, _ in {(row.topic, row.shard) for row in assignments}
    )
    assert shards_per_topic.pop(-1) >= 3
    assert sum(n_shards > 1 for n_shards in shards_per_topic.values()) <= 8 * 8
    resharded_df = assign_shards(
        skewed_df.repartition(5), 8, key="topic", virtual_nodes=8
    )
    assert sorted_tuples(resharded_df.collect()) == sorted_tuples(assignments)


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "one"),
        (None, "a"),
        (None, None),
    ]
    docs_df = documents(
        spark, rows, ["row", "position", "rank", "shard", "count", "a.b"]
    )
    sharded_df = assign_shards(docs_df, 40, virtual_nodes=4)
    assignments = sharded_df.collect()
    assert sharded_df.columns[2:] == [
        "row",
        "position",
        "rank",
        "count",
        "a.b",
        "shard",
        "slot",
    ]
    assert sorted_tuples(row[:3] for row in assignments) == sorted_tuples(
        (*row, "row") for row in rows
    )
    assert_balanced(assignments, 40)
    assert_no_python(sharded_df)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(PodiumError):
        assign_shards(documents(spark, []), 0)


def test_documents_are_balanced_across_forty_shards(spark, small_data):
    assignments = queries.document_shards(spark, small_data).collect()
    assert_balanced(assignments, 40)
    texts = (
        connect_duckdb(small_data)
        .sql("SELECT doc_id, encode(text) FROM documents")
        .fetchall()
    )
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in texts
    ]
    assert sorted_tuples(row[:4] for row in assignments) == sorted_tuples(expected)
