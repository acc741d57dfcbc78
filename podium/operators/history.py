"""Point-in-time history features for horses and jockeys.

A run's features use only runs in a strictly earlier slot (race date, race number). This prevents
leakage from its own result or from a simultaneous race at another course.

Most horses are windowed directly after one shuffle by horse. To handle skew, jockeys and hot horse
IDs are pre-aggregated per slot, windowed over those aggregates, and joined back. Window size is
then bounded by the number of slots, even for a placeholder ID that covers a third of all rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    dense_rank,
    desc,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from podium.functions.racing import (
    MAX_PLACING_POSITION,
    distance_band,
    is_top3_finish,
    extract_race_number,
)
from podium.operators.ordering import top_n_per_group
from podium.schema import (
    CONDITION_RATES,
    DISTANCE_BAND_FEATURES,
    FORM_FEATURES,
    HISTORY_COUNT_FEATURES,
    HISTORY_COUNTS,
    HISTORY_FLAGS,
    MODEL_READY_COLUMNS,
    SLOT,
)
from podium.session import broadcast_if_small, stage

RECENT_RUNS = 5
AVERAGED_RUNS = 3
RECENT_DAYS = 180

# Sort order for a horse's runs. The columns after the slot are only tie-breakers.
RUN_ORDER = [*SLOT, "racecourse", "meeting_round", "meeting_day"]

# Horse IDs with more runs than this are treated as hot keys. Affects the plan, not the result.
ORDINARY_RUNS = 1000

# Approximate cap on runs per task, since a task buffers its rows once per window sort.
RUNS_PER_TASK = 150_000

JOCKEY_SLOT = ["jockey_id", *SLOT]

HISTORY_KEY = ["kind", "entity_id"]

# Run columns required to build a horse's history record.
RUN_HISTORY_COLUMNS = ["horse_id", *RUN_ORDER, "finish_position", "horse_weight"]

_CONDITION_COLUMNS = ["distance_m", "surface"]

# Adds features to per-run or per-slot rows that carry `runs` and `top3` counts and `last_runs`.
_Step = Callable[[DataFrame], DataFrame]


def model_ready(runs: DataFrame) -> DataFrame:
    """Return accepted runs with their eight history features, in model-ready column order."""
    enriched_df = with_jockey_history(with_horse_history(runs), jockey_tallies(runs))
    return enriched_df.select(*MODEL_READY_COLUMNS)


def with_horse_history(runs: DataFrame) -> DataFrame:
    """Add the horse's recent form and its top-3 rates at this distance and on this surface."""
    rate_steps = {
        condition: _make_column_step(rate, _prior_top3_rate("horse_id", condition))
        for rate, condition in zip(CONDITION_RATES, _CONDITION_COLUMNS)
    }
    enriched_df = _apply_horse_steps(
        runs, {None: _with_recent_form, **rate_steps}, with_last_runs=True
    )
    return enriched_df.withColumn(
        "weight_change", col("horse_weight") - col("previous_weight")
    ).select(*runs.columns, *FORM_FEATURES, *CONDITION_RATES)


def jockey_tallies(runs: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Count `runs` and `top3` finishes per jockey and slot. A `sign` of -1 retracts a run."""
    return runs.groupBy(*JOCKEY_SLOT).agg(
        F.sum(lit(sign)).alias("runs"), F.sum(_top3_indicator() * sign).alias("top3")
    )


def with_jockey_history(runs: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add `earlier_rides` and `jockey_top3_rate`; both are null for jockeys not in `tallies`."""
    return runs.join(compute_jockey_history(tallies), JOCKEY_SLOT, "left")


def compute_jockey_history(tallies: DataFrame) -> DataFrame:
    """Compute `earlier_rides` and `jockey_top3_rate` before each slot in `jockey_tallies`."""
    history_df = tallies.select(
        *JOCKEY_SLOT,
        _prior_sum("runs", "jockey_id").alias("earlier_rides"),
        _prior_top3_rate("jockey_id").alias("jockey_top3_rate"),
    )
    return _prepare_slot_lookup(history_df)


def find_rows_without_slot(rows: DataFrame) -> DataFrame:
    """Return model-ready rows that cannot be ordered because their race key has no race number."""
    invalid_df = rows.filter(extract_race_number("race_id").isNull())
    return invalid_df.select(*MODEL_READY_COLUMNS, lit("no_race_number").alias("fault"))


def with_history_counts(rows: DataFrame) -> DataFrame:
    """Add the number of prior runs used by each history feature to model-ready rows."""
    runs = _with_slot(rows)
    count_steps = {
        None: _make_column_step("horse_history_count", _prior_sum("runs", "horse_id")),
        "distance_m": _make_column_step(
            "distance_history_count", _prior_sum("runs", "horse_id", "distance_m")
        ),
        "surface": _make_column_step(
            "surface_history_count", _prior_sum("runs", "horse_id", "surface")
        ),
    }
    prior_rides = _prior_sum("runs", "jockey_id").alias("jockey_history_count")
    jockey_counts = _prepare_slot_lookup(
        jockey_tallies(runs).select(*JOCKEY_SLOT, prior_rides)
    )
    enriched_df = _apply_horse_steps(runs, count_steps).join(
        jockey_counts, JOCKEY_SLOT, "left"
    )
    flags = {
        flag: (col(n) > 0).cast("int") for flag, n in zip(HISTORY_FLAGS, HISTORY_COUNTS)
    }
    return enriched_df.withColumns(flags).select(*HISTORY_COUNT_FEATURES.table_columns)


def with_distance_band_rate(rows: DataFrame) -> DataFrame:
    """Add the horse's prior top-3 rate in the same distance band to model-ready rows."""
    runs = _with_slot(rows).withColumn("band", distance_band(col("distance_m")))
    rate_step = _make_column_step(
        "distance_band_top3_rate", _prior_top3_rate("horse_id", "band")
    )
    return _apply_horse_steps(runs, {"band": rate_step}).select(
        *DISTANCE_BAND_FEATURES.table_columns
    )


def compute_current_history(
    horse_runs: DataFrame, jockey_counts: DataFrame
) -> DataFrame:
    """Compute history records for the next race from horse runs and `jockey_tallies` output."""
    return _compute_dated_history(horse_runs, jockey_counts).drop("first_race_date")


def update_history(records: DataFrame | None, runs: DataFrame) -> DataFrame:
    """Return updated `compute_current_history` records for the horses and jockeys in new runs.

    Recent form can only be updated incrementally with runs from later dates. A run on or before
    the horse's last recorded race date flags its record as `is_stale`.
    """
    delta_df = _compute_dated_history(runs, _with_unit_counts(runs))
    old = col("old")
    existing_df = (records or delta_df.limit(0)).select(
        *HISTORY_KEY, struct("*").alias("old")
    )
    counts = {
        name: col(name) + zeroifnull(old[name]) for name in ("run_count", "top3_count")
    }
    finishes = coalesce(concat(old["last_finishes"], "last_finishes"), "last_finishes")
    is_late = (col("kind") == "horse") & (
        col("first_race_date") <= old["last_race_date"]
    )
    updates = {
        **counts,
        "top3_rate": counts["top3_count"] / counts["run_count"],
        "last_race_date": greatest("last_race_date", old["last_race_date"]),
        "last_finishes": reverse(F.slice(reverse(finishes), 1, RECENT_RUNS)),
        "is_stale": is_late.eqNullSafe(True),
    }
    joined_df = delta_df.join(existing_df, HISTORY_KEY, "left")
    return joined_df.withColumns(updates).drop("first_race_date", "old")


def _compute_dated_history(
    horse_runs: DataFrame, jockey_counts: DataFrame
) -> DataFrame:
    def aggregate_totals(tallies: DataFrame, kind: str) -> DataFrame:
        entity_key = [lit(kind).alias("kind"), col(f"{kind}_id").alias("entity_id")]
        return tallies.groupBy(*entity_key).agg(
            F.sum("runs").alias("run_count"),
            F.sum("top3").alias("top3_count"),
            (F.sum("top3") / F.sum("runs")).alias("top3_rate"),
            F.min("race_date").alias("first_race_date"),
            F.max("race_date").alias("last_race_date"),
        )

    latest_first = [desc(name) for name in RUN_ORDER]
    recent_runs = sort_array(collect_list(_run_struct()))
    form_df = (
        top_n_per_group(horse_runs, ["horse_id"], latest_first, RECENT_RUNS, "recency")
        .groupBy(col("horse_id").alias("entity_id"))
        .agg(
            recent_runs["finish_position"].alias("last_finishes"),
            element_at(recent_runs, -1)["horse_weight"].alias("last_weight"),
        )
    )
    horses_df = aggregate_totals(_with_unit_counts(horse_runs), "horse").join(
        form_df, "entity_id"
    )
    return aggregate_totals(jockey_counts, "jockey").unionByName(
        horses_df, allowMissingColumns=True
    )


def _with_slot(rows: DataFrame) -> DataFrame:
    runs = rows.select(
        *MODEL_READY_COLUMNS, extract_race_number("race_id").alias("race_number")
    )
    return runs.filter(col("race_number").isNotNull())


def _prepare_slot_lookup(lookup_df: DataFrame) -> DataFrame:
    """Stage a lookup keyed by jockey and slot, hinting a sort-merge join if it is large.

    Staging one side lets Spark split skewed join partitions without extra configuration. The files
    are much smaller than the rows in memory, so Spark would otherwise broadcast millions of rows.
    """
    staged_df = stage(lookup_df)
    return staged_df if staged_df.count() <= RUNS_PER_TASK else staged_df.hint("merge")


def _make_column_step(name: str, feature: Column) -> _Step:
    return lambda tallies: tallies.withColumn(name, feature)


def _top3_indicator() -> Column:
    return is_top3_finish().eqNullSafe(True).cast("int")


def _with_unit_counts(runs: DataFrame) -> DataFrame:
    """Add `runs` = 1 and a `top3` indicator so single runs can be summed like aggregates."""
    return runs.withColumns({"runs": lit(1), "top3": _top3_indicator()})


def _apply_horse_steps(
    runs: DataFrame, steps: Mapping[str | None, _Step], with_last_runs: bool = False
) -> DataFrame:
    """Apply horse feature steps, keyed by condition column or None, isolating hot keys."""
    counts = runs.groupBy(col("horse_id").alias("hot_id")).count()
    is_hot_key = col("count") > ORDINARY_RUNS
    skew_aggs = count_if(is_hot_key), zeroifnull(F.sum(when(~is_hot_key, col("count"))))
    hot_key_count, unskewed_run_count = counts.agg(*skew_aggs).first()
    if not hot_key_count:
        return _apply_steps_to_runs(
            _repartition_by_horse(runs, unskewed_run_count), steps, with_last_runs
        )
    hot_keys = counts.filter(is_hot_key).select("hot_id")
    hot_keys = broadcast_if_small(stage(hot_keys))
    join_condition = col("horse_id").eqNullSafe(col("hot_id"))
    partitioned_df = _repartition_by_horse(
        runs.join(hot_keys, join_condition, "left_anti"), unskewed_run_count
    )
    unskewed_df = _apply_steps_to_runs(partitioned_df, steps, with_last_runs)
    skewed_df = _apply_steps_to_aggregates(
        stage(runs.join(hot_keys, join_condition, "left_semi")), steps, with_last_runs
    )
    return unskewed_df.unionByName(skewed_df)


def _repartition_by_horse(runs: DataFrame, run_count: int) -> DataFrame:
    if run_count <= RUNS_PER_TASK:
        return runs.repartition("horse_id")
    cores = runs.sparkSession.sparkContext.defaultParallelism
    return runs.repartition(
        cores * math.ceil(run_count / (cores * RUNS_PER_TASK)), "horse_id"
    )


def _apply_steps_to_runs(
    runs: DataFrame, steps: Mapping[str | None, _Step], with_last_runs: bool
) -> DataFrame:
    counts = _with_unit_counts(runs)
    if with_last_runs:
        horse_window = Window.partitionBy("horse_id").orderBy(*RUN_ORDER)
        counts = counts.withColumn("recency", -row_number().over(horse_window))
        counts = counts.withColumn("last_runs", array(_run_struct()))
    enriched_df = reduce(DataFrame.transform, steps.values(), counts)
    return enriched_df.drop("runs", "top3", "recency", "last_runs")


def _apply_steps_to_aggregates(
    runs: DataFrame, steps: Mapping[str | None, _Step], with_last_runs: bool
) -> DataFrame:
    enriched_df = runs
    sum_exprs = [F.sum(name).alias(name) for name in ("runs", "top3")]
    for condition, step in steps.items():
        key = ["horse_id", *SLOT, condition] if condition else ["horse_id", *SLOT]
        counts = _with_unit_counts(runs).groupBy(*key).agg(*sum_exprs)
        if with_last_runs and not condition:
            latest_df = top_n_per_group(
                runs, key, [*map(desc, RUN_ORDER)], RECENT_RUNS, "recency"
            )
            last_runs_df = latest_df.groupBy(*key).agg(
                collect_list(_run_struct()).alias("last_runs")
            )
            counts = _join_features_null_safe(counts, last_runs_df, key)
        features = stage(step(counts).drop("runs", "top3", "last_runs"))
        enriched_df = _join_features_null_safe(
            enriched_df, broadcast_if_small(features), key
        )
    return enriched_df


def _join_features_null_safe(
    runs: DataFrame, features: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join runs to `features` with null-safe equality. `key` must be unique in `features`."""
    renamed_df = features.withColumnsRenamed({name: f"_{name}" for name in key})
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in key]
    return runs.join(renamed_df, join_condition, "left").drop(
        *[f"_{name}" for name in key]
    )


def _prior_sum(amount: str, *scope: str) -> Column:
    """Sum `amount` over strictly earlier slots per `scope`; 0 if the last scope column is null."""
    slot_window = Window.partitionBy(*scope).orderBy(*SLOT)
    running_total = F.sum(amount).over(
        slot_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    slot_total = F.sum(amount).over(slot_window.rangeBetween(0, 0))
    return when(col(scope[-1]).isNotNull(), running_total - slot_total).otherwise(0)


def _prior_top3_rate(*scope: str) -> Column:
    return try_divide(_prior_sum("top3", *scope), _prior_sum("runs", *scope))


def _run_struct() -> Column:
    """Build a chronologically sortable struct of the run fields needed for recent form."""
    position = (-col("recency")).alias("position")
    return struct(*SLOT, position, "finish_position", "horse_weight")


def _with_recent_form(tallies: DataFrame) -> DataFrame:
    horse_window = Window.partitionBy("horse_id")
    # The last five runs fall within the last five slots, and each slot retains its latest five.
    slot_window = horse_window.orderBy("slot_number").rangeBetween(-RECENT_RUNS, -1)
    date_window = horse_window.orderBy(unix_date("race_date")).rangeBetween(
        -RECENT_DAYS, -1
    )
    recent_runs = sort_array(
        flatten(collect_list("last_runs").over(slot_window)), asc=False
    )
    windowed_df = tallies.withColumn(
        "slot_number", dense_rank().over(horse_window.orderBy(*SLOT))
    ).select(
        "*",
        recent_runs.alias("recent"),
        F.sum("runs").over(date_window).alias("recent_starts"),
    )

    previous_run = get("recent", 0)
    finishes_to_average = F.slice("recent.finish_position", 1, AVERAGED_RUNS)
    finishes = F.slice("recent.finish_position", 1, RECENT_RUNS)
    finish_sum = aggregate(
        finishes_to_average, lit(0), lambda acc, finish: acc + finish
    )
    top3_finishes = F.filter(finishes, lambda finish: finish <= MAX_PLACING_POSITION)
    return windowed_df.select(
        *tallies.columns,
        previous_run["horse_weight"].alias("previous_weight"),
        datediff("race_date", previous_run["race_date"])
        .cast("double")
        .alias("days_since_last"),
        zeroifnull("recent_starts").cast("double").alias("starts_last_180d"),
        try_divide(finish_sum, size(finishes_to_average)).alias("avg_finish_last3"),
        try_divide(size(top3_finishes), size(finishes)).alias("top3_rate_last5"),
    )
