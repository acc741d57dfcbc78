"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013). In each epoch the
shards train in parallel from the broadcast optimizer state, and Spark averages their deltas per
feature. Only that state, whose size is set by `hash_bits`, is collected and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    struct,
    xxhash64,
)

from podium.errors import ModelError
from podium.llm.arrays import flatten, build_list_array, offsets_to_row_indices
from podium.llm.words import (
    extend_hashes,
    build_hashed_vocabulary,
    split_words,
    slice_text_batch,
)
from podium.session import (
    limit_arrow_batch_bytes,
    broadcast_if_small,
    eager_shuffle_cleanup,
    stage,
)

# The broadcast state is two doubles per feature: 256 MB at this width.
MAX_HASH_BITS = 24
_BATCH_BYTES = 2**21
# State deltas are shuffled and summed in chunks of this many features.
_DELTA_CHUNK_SIZE = 2**14
_DELTA_SCHEMA = "start bigint, change binary"


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for hashing word n-grams up to `order` into 2 ** `hash_bits` columns.

    Each run of ASCII punctuation is a separate token, and case is preserved. A token that repeats
    one of the previous `echoes` tokens also increments a repetition feature for that distance, so
    repetition is detected even for words unseen in training. Each value is the square root of the
    n-gram's relative frequency, so vectors have unit L2 norm regardless of text length.
    """

    order: int = 2
    hash_bits: int = 20
    echoes: int = 4

    def __post_init__(self):
        if self.order < 1 or not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ModelError(
                f"features need an order of 1 or more and 1 to {MAX_HASH_BITS} bits"
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as (rows, columns, values), sorted by row."""
        words = split_words(texts, lower=False)
        vocabulary, token_ids = build_hashed_vocabulary(words)
        tokens = vocabulary[token_ids]
        rows = offsets_to_row_indices(words.offsets)
        hashes, keys = tokens, []
        for offset in range(self.order):
            hashes = extend_hashes(hashes[:-1], tokens[offset:]) if offset else hashes
            columns = (hashes >> np.uint64(64 - self.hash_bits)).view(np.int64)
            in_same_text = rows[offset:] == rows[: len(hashes)]
            keys.append((rows[offset:] << self.hash_bits | columns)[in_same_text])
        for distance in range(1, self.echoes + 1):
            current = slice(distance, None)
            lagged = slice(None, -distance)
            is_repeat = (tokens[current] == tokens[lagged]) & (
                rows[current] == rows[lagged]
            )
            keys.append(
                rows[current][is_repeat] << self.hash_bits
                | distance % 2**self.hash_bits
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> self.hash_bits
        columns = keys & (2**self.hash_bits - 1)
        return rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows])


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: learning rate (`alpha`, `beta`), regularisation, epochs and batching."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4
    batch_rows: int = 8
    shard_bytes: int = 2**23

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per feature column, followed by the intercept."""

    features: FeatureConfig
    weights: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> Column:
        """Return the probability of label 1 for each text. Empty texts use only the intercept."""
        features = self.features
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def compute_logits(texts: pa.Array) -> np.ndarray:
            rows, cols, values = features.of(texts)
            return (
                np.bincount(rows, weights.value[cols] * values, len(texts))
                + weights.value[-1]
            )

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            logits = [
                compute_logits(texts[part])
                for part in slice_text_batch(texts, _BATCH_BYTES)
            ]
            return pa.array(_sigmoid(np.concatenate(logits)))

        return quality_score(_pad_punctuation(text))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 40_000,
    features: FeatureConfig = FeatureConfig(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a classifier for the 0/1 `label` on the full texts of up to `max_examples` ids.

    The labelled ids with the smallest hashes are sampled, so the model does not depend on row order
    or partitioning. Labels with a null id, or that are neither 0 nor 1, are ignored. Multiple
    labels for an id are averaged, and duplicate documents count once. With no training examples,
    every score is 0.5.
    """
    target = col(label).cast("double")
    valid_labels = labels.filter(target.isin(0, 1) & col(doc_id).isNotNull())
    targets = valid_labels.groupBy(col(doc_id).alias("id")).agg(
        avg(target).alias("target")
    )
    texts = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
    matched_targets = targets.join(texts.select("id"), "id", "left_semi")
    sample = stage(matched_targets.orderBy(xxhash64("id"), "id").limit(max_examples))
    examples = texts.join(broadcast_if_small(sample), "id")
    spark = docs.sparkSession
    state = np.zeros((2, 2**features.hash_bits + 1))
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark, _BATCH_BYTES):
        shards = _build_training_shards(examples, features, ftrl.shard_bytes)
        shard_count = shards.count()
        for _ in range(ftrl.epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            deltas = shards.mapInArrow(
                partial(_train_epoch, ftrl, broadcast_state), _DELTA_SCHEMA
            )
            summed_deltas = stage(
                deltas.groupBy("start").applyInArrow(_sum_deltas, _DELTA_SCHEMA)
            )
            for start, delta in summed_deltas.collect():
                mean_delta = (
                    np.frombuffer(delta, np.float32).reshape(2, -1) / shard_count
                )
                state[:, start : start + _DELTA_CHUNK_SIZE] += mean_delta
            broadcast_state.destroy()
    return QualityModel(features, ftrl.weights(*state))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float, *, text: str = "text"
) -> DataFrame:
    """Return rows scoring at least `threshold`, unchanged. Duplicate rows are filtered alike."""
    return docs.filter(model.score(docs, text) >= threshold)


def _pad_punctuation(text: str) -> Column:
    return regexp_replace(text, r"\p{Punct}+", " $0 ")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _vectorize_text(features: FeatureConfig, text: str) -> Column:
    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values = features.of(texts)
        fields = [columns.astype(np.int32), values.astype(np.float32)]
        list_arrays = [build_list_array(field, rows, len(texts)) for field in fields]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    @arrow_udf("columns array<int>, values array<float>")
    def hashed_ngrams(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [vectorize(texts[part]) for part in slice_text_batch(texts, _BATCH_BYTES)]
        )

    return hashed_ngrams(_pad_punctuation(text))


def _build_training_shards(
    examples: DataFrame, features: FeatureConfig, shard_bytes: int
) -> DataFrame:
    """Stage one row per shard, holding deduplicated vectors for about `shard_bytes` of text."""
    hashed = examples.withColumn("draw", xxhash64("id", "text"))
    sizes = hashed.select("draw", octet_length("text").alias("size")).distinct()
    shard = pmod(
        "draw", lit((sizes.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1)
    )
    sharded = hashed.withColumns(
        {"shard": shard, "vector": _vectorize_text(features, "text")}
    )
    example = struct("draw", "target", "vector.columns", "vector.values")
    return stage(sharded.groupBy("shard").agg(collect_set(example).alias("examples")))


def _train_epoch(
    ftrl: FtrlConfig, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train one epoch on each shard and yield its delta from the broadcast state."""
    for shard in (shard for batch in batches for shard in batch["examples"]):
        examples = shard.values.sort(by="draw")
        targets = examples.field("target").to_numpy()
        (columns, offsets), (values, _) = map(flatten, examples.flatten()[2:])
        z, n = state = shared.value.copy()
        # Append the intercept to every example as a constant feature.
        columns = np.insert(columns, offsets[1:], len(z) - 1)
        values = np.insert(values, offsets[1:], 1)
        offsets = offsets + np.arange(len(offsets))
        for batch_start in range(0, len(targets), ftrl.batch_rows):
            bounds = offsets[batch_start : batch_start + ftrl.batch_rows + 1]
            rows = offsets_to_row_indices(bounds)
            x = values[bounds[0] : bounds[-1]]
            active_cols, inverse = np.unique(
                columns[bounds[0] : bounds[-1]], return_inverse=True
            )
            old_n = n[active_cols]
            weights = ftrl.weights(z[active_cols], old_n)
            errors = _sigmoid(np.bincount(rows, weights[inverse] * x))
            errors -= targets[batch_start : batch_start + ftrl.batch_rows]
            gradient = np.bincount(inverse, errors[rows] * x)
            n[active_cols] = new_n = old_n + gradient**2
            z[active_cols] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / ftrl.alpha * weights
            )
        delta, starts = (state - shared.value).astype(np.float32), range(
            0, len(z), _DELTA_CHUNK_SIZE
        )
        chunks = [
            delta[:, start : start + _DELTA_CHUNK_SIZE].tobytes() for start in starts
        ]
        yield pa.record_batch({"start": starts, "change": chunks})


def _sum_deltas(changes: pa.Table) -> pa.Table:
    """Sum deltas in a fixed order so that floating-point rounding is deterministic."""
    chunks = sorted(changes["change"].to_pylist())
    total = sum(np.frombuffer(chunk, np.float32) for chunk in chunks)
    return pa.table({"start": changes["start"][:1], "change": [total.tobytes()]})
