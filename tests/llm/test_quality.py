import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from podium.llm import queries
from podium.llm.quality import (
    FeatureConfig,
    FtrlConfig,
    drop_low_quality,
    train_quality_model,
)
from tests.helpers import connect_duckdb
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, sorted_tuples

SMALL_FEATURES = FeatureConfig(hash_bits=12)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def ordered_texts(count):
    """Generate texts from one vocabulary, ascending at odd indices and descending at even ones."""
    rng = random.Random(1)
    starts = [rng.randrange(20) for _ in range(count)]
    offset_ranges = [range(12) if i % 2 else range(12, 0, -1) for i in range(count)]
    return [
        " ".join(f"w{(start + i) % 20}" for i in offsets)
        for start, offsets in zip(starts, offset_ranges)
    ]


def test_single_shard_training_matches_published_ftrl_update(spark):
    rows = list(enumerate(ordered_texts(30)))
    ftrl = FtrlConfig(epochs=2, batch_rows=1, l1=0.05)
    docs_df = documents(spark, rows)
    labels_df = make_labels_df(spark, [(n, n % 2) for n, _ in rows])
    model = train_quality_model(docs_df, labels_df, features=SMALL_FEATURES, ftrl=ftrl)

    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    def predict(text):
        _, columns, values = SMALL_FEATURES.of(pa.array([text]))
        x = {**dict(zip(columns, values)), 2**12: 1}
        return x, 1 / (
            1 + math.exp(-sum(compute_weight(i) * value for i, value in x.items()))
        )

    for doc_id, text in docs_df.orderBy(xxhash64("doc_id", "text")).collect() * 2:
        x, p = predict(text)
        for i, value in x.items():
            g = (p - doc_id % 2) * value
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += g * g
    assert model.weights == pytest.approx(
        [compute_weight(i) for i in range(2**12 + 1)], abs=1e-4
    )
    for text, score in docs_df.select("text", model.score(docs_df)).collect():
        assert score == pytest.approx(predict(text)[1], abs=1e-4)


def test_sharded_training_learns_word_order_regardless_of_partitioning(spark):
    docs_df = documents(spark, enumerate(ordered_texts(600)))
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(400)])
    options = {
        "features": SMALL_FEATURES,
        "ftrl": FtrlConfig(shard_bytes=1700),
        "max_examples": 300,
    }
    model = train_quality_model(docs_df, labels_df, **options)
    filtered_df = drop_low_quality(docs_df.filter("doc_id >= 400"), model, 0.7)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(401, 600, 2)
    )
    retrained_model = train_quality_model(
        docs_df.repartition(7), labels_df.repartition(3), **options
    )
    assert retrained_model.weights == pytest.approx(model.weights, abs=1e-9)


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["a b a b", None, "b", "", "a b c"]
    rows, columns, values = FeatureConfig(order=3).of(pa.array(texts))
    for row, text in enumerate(texts):
        _, expected_columns, expected_values = FeatureConfig(order=3).of(
            pa.array([text], pa.string())
        )
        assert columns[rows == row].tolist() == expected_columns.tolist()
        assert values[rows == row].tolist() == expected_values.tolist()
    assert sorted(np.round(values[rows == 0] ** 2 * 11)) == [1, 1, 1, 2, 2, 2, 2]


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    docs_df = documents(spark, rows, ["target", "id", "quality"])
    labels = [
        (0, 0),
        (1, 0),
        (3, 1),
        (3, 1),
        (4, 1),
        (4, 0),
        (5, None),
        (6, 7),
        (None, 1),
        (99, 0),
    ]
    model = train_quality_model(
        docs_df, make_labels_df(spark, [*labels, (9, 1)]), features=SMALL_FEATURES
    )
    scores = docs_df.select("text", model.score(docs_df)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""] < 0.5 < dict(scores)["one"]
    assert sorted_tuples(
        drop_low_quality(docs_df, model, 0).collect()
    ) == sorted_tuples(docs_df.collect())


def test_score_is_one_half_without_training_examples(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "a")])
    model = train_quality_model(
        empty_df, make_labels_df(spark, []), features=SMALL_FEATURES
    )
    assert docs_df.select(model.score(docs_df)).first()[0] == 0.5
    assert drop_low_quality(empty_df, model, 0.7).collect() == []


def test_predicts_held_out_labels(spark, small_data):
    labels = dict(
        connect_duckdb(small_data).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    scored_rows = queries.quality_scores(spark, small_data).collect()
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in held_out_rows
            if labels[row.doc_id] == label
        ]
        assert sum(correct) / len(correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = documents(spark, enumerate(ordered_texts(40)))
    held_out_df = docs_df.selectExpr("doc_id", "1 AS quality").filter(
        "crc32(string(doc_id)) % 4 = 2"
    )
    assert (
        not held_out_df.isEmpty()
        and not queries.fit_quality_classifier(docs_df, held_out_df).weights.any()
    )
