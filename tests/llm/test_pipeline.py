from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from podium.queries import table
from podium.session import stage
from tests.helpers import connect_duckdb
from tests.llm.helpers import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def planted(tiny_data):
    """Derive synthetic rows from the dataset for specific stages to drop, and add edge cases."""
    conn = connect_duckdb(tiny_data)
    longest_text_sql = (
        "SELECT arg_max(text, n_chars) FROM documents NATURAL JOIN labels WHERE quality"
    )
    (high_quality,), (low_quality,) = (
        conn.sql(f"{longest_text_sql} = {label}").fetchall()[0] for label in (1, 0)
    )
    (benchmark_text,) = conn.sql(
        "SELECT string_agg(text, ' ') FROM benchmark"
    ).fetchall()[0]
    words = high_quality.split()
    clean_text = " ".join(reversed(words))
    rows = [
        (9001, low_quality),
        (9002, "  ".join(words)),
        (9003, benchmark_text),
        (9004, clean_text),
        (9004, clean_text),
    ]
    return [*rows, *enumerate(EDGE_CASE_TEXTS, 9100), (None, " ".join(words[::2]))]


def test_each_stage_drops_expected_injected_rows(spark, tiny_data, planted):
    injected_df = spark.createDataFrame(planted, "doc_id bigint, text string")
    docs_df = table(spark, tiny_data, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    colliding_columns = [
        "score",
        "fingerprint",
        "key",
        "row",
        "contaminated",
        "size",
        "copies",
        "position",
    ]
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    columns = docs_df.columns
    input_rows = set(docs_df.collect())
    counts_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, tiny_data))
        output_rows = docs_df.select(columns).collect()
        assert set(output_rows) <= input_rows
        input_rows, counts_by_stage[name] = set(output_rows), Counter(
            row.doc_id for row in output_rows
        )

    def get_injected_counts(name):
        return [
            counts_by_stage[name][doc_id] for doc_id in (9001, 9002, 9003, 9004, None)
        ]

    assert get_injected_counts("quality") == [0, 1, 1, 2, 1]
    assert get_injected_counts("near_duplicates") == [0, 0, 1, 1, 1]
    assert get_injected_counts("decontamination") == [0, 0, 0, 1, 1]
    assert set(counts_by_stage["mixing"].values()) == {1, 2}
    assert counts_by_stage["sharding"] == counts_by_stage["mixing"]


def test_all_stages_handle_empty_input(spark, tiny_data):
    empty_df = table(spark, tiny_data, "documents").limit(0)
    assert all(
        transform(spark, empty_df, tiny_data).isEmpty()
        for _, transform in corpus_pipeline.STAGES
    )


def test_end_to_end_run_produces_balanced_shards(spark, tiny_data):
    result_df = corpus_pipeline.run(spark, tiny_data)
    assert result_df.columns == [
        *table(spark, tiny_data, "documents").columns,
        "shard",
        "slot",
    ]
    shard_sizes = Counter(row.shard for row in result_df.collect())
    assert (
        len(shard_sizes) == 40
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
