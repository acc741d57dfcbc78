"""Mix sources to target weights, using only built-in Spark functions.

Each source is repeated for as many full epochs as fit in its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): documents are sorted by an exponential
key divided by their quality weight, and selected until their cumulative size reaches the remainder.
Running totals use range partitioning, so large sources are distributed across the cluster and any
number of sources is supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnan,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from podium.errors import PodiumError
from podium.operators.ordering import with_position, with_running_totals
from podium.session import broadcast_if_small, stage

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("bigint")


def prose_weight(text: str = "text") -> Column:
    """Return a heuristic quality weight: 1 for plain prose, halved for every 2% of symbols."""
    symbol_count = regexp_count(text, lit(r"[!#-&*+<-@\[-`{-~]"))
    return F.pow(0.5, zeroifnull(try_divide(symbol_count, octet_length(text))) / 0.02)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_ratio: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    quality: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each document's id, source, `size`, `source_size`, `target`, `copies` and `taken`.

    A budget of `budget_ratio` times the total size is split across sources by `weights`. A mapping
    assigns weights by name, defaulting to 0; a sequence is cycled over the sorted sources, nulls
    last. Each target is capped at `max_epochs` times its source's size, and the excess is
    redistributed to the other sources.

    `size` defaults to `word_count()`. A source's total `taken` is within half a document of its
    target. The probability of being sampled for the partial epoch increases with `quality`, which
    defaults to 1; documents with null or non-positive quality are sampled last. Empty documents
    are copied like any other but add no size. Rows with the same id and source are merged into one
    document and their sizes summed. The plan is deterministic for a given `seed` and input,
    regardless of row order or partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_ratio < 0
        or max_epochs < 1
    ):
        raise PodiumError(
            "a mix needs weights and a budget of at least 0, and at least one epoch"
        )
    doc_metrics = docs.select(
        col(doc_id).alias("id"),
        struct(col(source).alias("name")).alias("source"),
        zeroifnull(word_count() if size is None else size).cast("bigint").alias("size"),
        (lit(1) if quality is None else quality).cast("double").alias("quality"),
    )
    agg_exprs = [F.sum("size").alias("size"), F.max("quality").alias("quality")]
    documents = stage(doc_metrics.groupBy("id", "source").agg(*agg_exprs))
    sources = stage(documents.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stage(
        _allocate_target_sizes(
            _with_source_weights(sources, weights), budget_ratio, max_epochs
        )
    )

    uniform = (shiftrightunsigned(xxhash64("id", lit(seed)), 12) + 0.5) / 2**52
    has_valid_quality = (col("quality") > 0) & ~isnan("quality")
    sampling_key = when(has_valid_quality, -log(uniform) / col("quality")).otherwise(
        float("inf")
    )
    keyed_docs = documents.select("id", "source", "size", sampling_key.alias("key"))
    running_totals = with_running_totals(
        keyed_docs, ["source"], ["key", "id"], {"size": col("size")}
    )

    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("size_before") + col("size") / 2 < remainder).cast(
        "bigint"
    )
    return running_totals.join(broadcast_if_small(targets), "source").select(
        col("id").alias(doc_id),
        col("source.name").alias(source),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, *, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Replicate each row of `docs`, unchanged, by the `copies` count in its `plan_mix` row."""
    join_key = struct(doc_id, source).alias("key")
    copy_counts = stage(plan.filter(col("copies") > 0).select(join_key, "copies"))
    sampled_docs = docs.select(join_key, struct("*").alias("row")).join(
        broadcast_if_small(copy_counts), "key"
    )
    return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = col("source.name")
    if isinstance(weights, Mapping):
        weights_by_name = {
            key: float(weight) for key, weight in weights.items() if key is not None
        }
        lookup = map_from_arrays(
            lit([*weights_by_name]), lit([*weights_by_name.values()])
        )
        weight = lookup.cast("map<string, double>")[name.cast("string")]
        weight = when(name.isNull(), float(weights.get(None, 0))).otherwise(weight)
    else:
        sources = with_position(sources, [], [name.asc_nulls_last()], "place")
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[weight_idx]
    return sources.select("source", "source_size", zeroifnull(weight).alias("weight"))


def _allocate_target_sizes(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: each source gets `level` times its weight, up to its cap.

    Sources saturate in ascending order of cap per weight. Assuming any prefix is saturated gives a
    lower bound on the level, which is exact for the correct prefix, so the level is the maximum of
    these candidates.
    """
    size_cap = (col("source_size") * max_epochs).cast("double")
    capped_sources = sources.withColumns(
        {"limit": size_cap, "full_at": try_divide(size_cap, "weight")}
    )
    sum_columns = {name: col(name) for name in ("source_size", "limit", "weight")}
    order_by = [col("full_at").asc_nulls_last(), "source"]
    running_totals = with_running_totals(capped_sources, [], order_by, sum_columns)
    remaining_budget = budget_ratio * col("source_size_total") - col("limit_before")
    candidate_level = try_divide(
        remaining_budget, col("weight_total") - col("weight_before")
    )
    level = (
        running_totals.filter(col("weight") > 0).agg(F.max(candidate_level)).first()[0]
        or 0.0
    )
    target = least("limit", level * col("weight"))
    return capped_sources.select("source", "source_size", target.alias("target"))
