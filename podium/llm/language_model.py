"""Score documents with an n-gram model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order (Jelinek and Mercer, 1980). The mixture weights depend on the context's bucket: the
highest order whose context was seen, and the log2 bin of that context's count. They are fitted by
expectation-maximisation on leave-one-out counts: each training document in turn is excluded from
the counts and predicted from all the others.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from podium.errors import PodiumError
from podium.llm.ngram_counts import TokenBlock, Corpus, count_ngrams, map_blocks
from podium.session import eager_shuffle_cleanup, stage

# Held-out tokens are aggregated into a histogram by bucket and the log2 bins of their estimates.
# With three orders it has fewer than 64 ** 4 rows for any corpus, and in practice under a million.
MAX_ORDER = 3
_NUM_LOG2_BINS = 64
_SCORES_SCHEMA = (
    "held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
)


class _Model(NamedTuple):
    order: int
    train_tokens: int
    train_documents: int
    uniform: float


def score_documents(
    docs: DataFrame,
    *,
    held_out: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    order: int = 3,
    delete_own: bool = False,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Train on the rows where `held_out` is not true, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
    empty text has only the end token. Duplicate rows are each counted and scored. The result
    contains the id, `held_out`, and:

    * `n_tokens`, `n_known`: the number of tokens in the text, and how many were seen in training.
    * `train_tokens`: the token count of all training rows. If it is 0, all scores are 0.
    * `base_score`: the log10 probability under a baseline unigram model with add-one smoothing.
    * `score`, `perplexity`: the interpolated model's log10 probability and per-token perplexity.

    With `delete_own`, a training document is scored without its own counts, which makes it
    comparable with held-out ones. `block_bytes` bounds task memory and does not affect results.
    """
    if not 1 <= order <= MAX_ORDER:
        raise PodiumError(f"the order must be 1 to {MAX_ORDER}")
    is_training = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    texts = docs.select(doc_id, text, is_training).toDF("id", "text", "training")
    corpus = count_ngrams(texts, order, block_bytes)
    score_fn = partial(
        _score_block,
        _build_model(corpus, order),
        fit_mixture_weights(corpus, order),
        delete_own,
    )
    schema = StructType.fromDDL(_SCORES_SCHEMA).add("id", texts.schema["id"].dataType)
    return map_blocks(corpus, score_fn, schema).select(
        col("id").alias(doc_id),
        "held_out",
        "n_tokens",
        "n_known",
        lit(corpus.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def fit_mixture_weights(corpus: Corpus, order: int) -> np.ndarray:
    """Fit per-bucket mixture weights: one row for the uniform distribution, then one per order."""
    model = _build_model(corpus, order)
    block_counts = map_blocks(
        corpus, partial(_count_block_cells, model), "cell bigint, tokens bigint"
    )
    with eager_shuffle_cleanup(block_counts.sparkSession):
        cell_counts = stage(
            block_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
        )
    histogram = cell_counts.toArrow().sort_by("cell")
    buckets, *log2_bins = np.unravel_index(
        histogram["cell"].to_numpy(), _cell_shape(order)
    )
    bin_centres = [
        np.where(bins > 0, 2.0 ** (1.5 - bins), 0).clip(max=1) for bins in log2_bins
    ]
    estimates = np.stack([np.full(len(buckets), model.uniform), *bin_centres])
    return run_expectation_maximisation(
        buckets, estimates, histogram["tokens"].to_numpy()
    )


def run_expectation_maximisation(
    buckets: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    iterations: int = 200,
) -> np.ndarray:
    """Fit mixture weights to held-out `token_counts`, with one row of `estimates` per component.

    Each component available to a bucket gets a pseudocount of one, so its weight never reaches
    zero and a bucket with no held-out tokens gets uniform weights.
    """
    bucket_count = len(estimates) * _NUM_LOG2_BINS
    is_available = (
        np.arange(len(estimates))[:, None] <= np.arange(bucket_count) // _NUM_LOG2_BINS
    )
    weights = is_available / is_available.sum(axis=0)
    for _ in range(iterations):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= token_counts / responsibilities.sum(axis=0)
        expected_counts = is_available + np.stack(
            [np.bincount(buckets, resp, bucket_count) for resp in responsibilities]
        )
        weights, prev_weights = expected_counts / expected_counts.sum(axis=0), weights
        if np.abs(weights - prev_weights).max() < 1e-6:
            break
    return weights


def _build_model(corpus: Corpus, order: int) -> _Model:
    """Build the model, treating all out-of-vocabulary words as one extra vocabulary entry."""
    uniform_prob = 1 / (corpus.vocabulary_size + 1)
    return _Model(order, corpus.train_tokens, corpus.train_documents, uniform_prob)


def _cell_shape(order: int) -> tuple[int, ...]:
    return ((order + 1) * _NUM_LOG2_BINS, *[_NUM_LOG2_BINS] * order)


def _compute_estimates(
    model: _Model, block: TokenBlock, answers: pa.Table, delete_own: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order."""
    is_excluded = block.training & delete_own
    context_counts = (model.train_tokens - is_excluded * np.diff(block.offsets))[
        block.documents
    ]
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    for order in range(1, model.order + 1):
        counts = block.counts(answers, order, delete_own)
        estimates.append(counts / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * _NUM_LOG2_BINS + np.frexp(context_counts)[1],
            buckets,
        )
        # Only the end token has no successor, so n-gram counts are the next order's context counts.
        context_counts = block.preceding(counts, model.train_documents - is_excluded)
    return buckets, estimates


def _count_block_cells(model: _Model, row: pa.Table, answers: pa.Table) -> pa.Table:
    block = TokenBlock(row)
    buckets, estimates = _compute_estimates(model, block, answers, delete_own=True)
    # Bin 0 holds estimates of 0, bin 1 exactly 1, bin 2 the interval [0.5, 1), and so on.
    log2_bins = [
        np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0) for estimate in estimates
    ]
    cells = np.ravel_multi_index(
        [buckets, *log2_bins], _cell_shape(model.order), mode="clip"
    )
    cells, token_counts = np.unique(
        cells[block.training[block.documents]], return_counts=True
    )
    return pa.table({"cell": cells, "tokens": token_counts})


def _score_block(
    model: _Model,
    weights: np.ndarray,
    delete_own: bool,
    row: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    block = TokenBlock(row)
    buckets, estimates = _compute_estimates(model, block, answers, delete_own)
    components = zip(weights, [model.uniform, *estimates], strict=True)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in components
    )
    counts = block.counts(answers, 1, delete_own=False)
    doc_starts = block.offsets[:-1]
    baseline_probs = (counts + 1) / (model.train_tokens + round(1 / model.uniform))
    return pa.table(
        {
            "held_out": ~block.training,
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(baseline_probs), doc_starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
            "id": row["ids"][0].values,
        }
    )
