import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from podium.errors import PodiumError
from podium.llm import queries, statements
from podium.llm.language_model import (
    fit_mixture_weights,
    run_expectation_maximisation,
    score_documents,
)
from podium.llm.ngram_counts import count_ngrams
from tests.helpers import assert_same_rows, connect_duckdb
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, tokenize_words


def make_markov_texts(count):
    """Generate synthetic texts where a word often depends on the previous one or two words."""
    rng, texts = random.Random(5), []
    for _ in range(count):
        words = [rng.randrange(30), rng.randrange(30)]
        for _ in range(rng.randrange(60)):
            candidates = [
                words[-1] * 7 + 1,
                words[-1] + words[-2] * 3,
                rng.randrange(30),
            ]
            words.append(rng.choice(candidates) % 30)
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def extract_trigrams(text):
    tokens = [" start", " start", *tokenize_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams_and_contexts(texts):
    ngrams = Counter(
        trigram[i:]
        for text in texts
        for trigram in extract_trigrams(text)
        for i in range(3)
    )
    contexts = Counter(
        trigram[i:2]
        for text in texts
        for trigram in extract_trigrams(text)
        for i in range(3)
    )
    return ngrams, contexts


def reference_estimates(text, corpus_counts, excluded_texts=()):
    """Yield each token's bucket and its uniform, unigram, bigram and trigram probabilities."""
    (ngrams, contexts), (excluded_ngrams, excluded_contexts) = (
        corpus_counts,
        count_ngrams_and_contexts(excluded_texts),
    )
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngrams) + 1)
    for trigram in extract_trigrams(text):
        bucket, estimates = 0, [uniform_prob]
        for order in (1, 2, 3):
            ngram = trigram[3 - order :]
            context_count = contexts[ngram[:-1]] - excluded_contexts[ngram[:-1]]
            estimates.append(
                (ngrams[ngram] - excluded_ngrams[ngram]) / context_count
                if context_count
                else 0
            )
            bucket = (
                64 * order + context_count.bit_length() if context_count else bucket
            )
        yield bucket, estimates


@pytest.fixture(scope="module")
def learnt(spark):
    texts = [*make_markov_texts(150), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (1, texts[1]), (None, "W1 W8")]
    training_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 5]
    docs_df = documents(spark, rows, ["training", "block", "score"])
    flagged_df = docs_df.selectExpr(
        "doc_id AS id", "text", "NOT doc_id % 5 <=> 0 AS training"
    )
    return (
        docs_df,
        rows,
        training_texts,
        fit_mixture_weights(count_ngrams(flagged_df, 3, 2**22), 3),
    )


@pytest.mark.parametrize("delete_own", [False, True])
def test_scores_match_reference_mixture_regardless_of_block_size(learnt, delete_own):
    docs_df, rows, training_texts, weights = learnt
    corpus_counts = count_ngrams_and_contexts(training_texts)
    expected = []
    for doc_id, text in rows:
        held_out = doc_id is not None and doc_id % 5 == 0
        tokens = list(
            reference_estimates(
                text, corpus_counts, [text] * (delete_own and not held_out)
            )
        )
        score = sum(
            math.log10(weights[:, bucket] @ estimates) for bucket, estimates in tokens
        )
        expected.append((doc_id, held_out, len(tokens), score))
    options = {
        "held_out": col("doc_id") % 5 == 0,
        "delete_own": delete_own,
        "block_bytes": 3000,
    }
    scored_df = score_documents(docs_df, **options).select(
        "doc_id", "held_out", "n_tokens", "score"
    )
    assert_same_rows(scored_df.collect(), expected)


def test_weights_match_leave_one_out_likelihood_of_unaggregated_fit(learnt):
    _, _, training_texts, weights = learnt
    corpus_counts = count_ngrams_and_contexts(training_texts)
    tokens = [
        token
        for text in training_texts
        for token in reference_estimates(text, corpus_counts, [text])
    ]
    buckets, estimates = (np.array(column).T for column in zip(*tokens))
    exact_weights = run_expectation_maximisation(
        buckets, estimates, np.ones(len(tokens))
    )

    def mean_log_likelihood(mixture):
        return np.log10((mixture[:, buckets] * estimates).sum(axis=0)).mean()

    assert weights.sum(axis=0) == pytest.approx(1)
    assert mean_log_likelihood(weights) == pytest.approx(
        mean_log_likelihood(exact_weights), abs=0.002
    )
    assert mean_log_likelihood(weights) > mean_log_likelihood(
        np.full_like(weights, 0.25)
    )


def test_expectation_maximisation_recovers_known_mixture():
    estimates = np.array([[0.25, 0.25, 0.25, 0.25], [0.7, 0.2, 0.1, 0.0]])
    token_counts = 1e7 * np.array([0.3, 0.7]) @ estimates
    weights = run_expectation_maximisation(np.full(4, 70), estimates, token_counts)
    assert weights[:, 70] == pytest.approx([0.3, 0.7], abs=1e-3)


def test_handles_empty_training_set_or_input_and_rejects_zero_order(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b")]), held_out=lit(True), order=2
    )
    assert [tuple(row) for row in scored_df.collect()] == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    ]
    assert score_documents(documents(spark, []), order=1).collect() == []
    with pytest.raises(PodiumError):
        score_documents(documents(spark, []), order=0)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    scored_rows = queries.language_model_scores(spark, small_data).collect()
    conn = connect_duckdb(small_data)
    ids = [doc_id for (doc_id,) in conn.sql("SELECT doc_id FROM documents").fetchall()]
    held_out_flags = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    conn.register(
        "held_out_flags", pa.table({"doc_id": ids, "held_out": held_out_flags})
    )
    assert_same_rows(
        [row[:6] for row in scored_rows], conn.sql(statements.UNIGRAM_SCORES).fetchall()
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
