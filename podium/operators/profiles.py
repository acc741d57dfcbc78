"""Data profiling and audits of feature tables, used to assess features before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from podium.functions.racing import DISTANCE_BANDS, distance_band, relative_horse_number
from podium.operators import distributions
from podium.operators.distributions import (
    count_values,
    is_value,
    rank_values,
    count_rows_where,
)
from podium.schema import BASE_FEATURES, HISTORY_COUNTS, HISTORY_FLAGS, FeatureSet
from podium.session import local_table, materialize

MISSING_CATEGORY = "<missing>"

# Each audit pairs a recomputed count with a stored feature that should be null if and only if
# the count is 0.
HISTORY_AUDITS = {
    "previous_history_mismatch": ("horse_history_count", "avg_finish_last3"),
    "distance_history_mismatch": ("distance_history_count", "distance_top3_rate"),
    "surface_history_mismatch": ("surface_history_count", "surface_top3_rate"),
    "jockey_history_mismatch": ("jockey_history_count", "jockey_top3_rate"),
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
MEDIAN_SKETCH_ACCURACY = 10_000

_SUMMARY_STAT_COLUMNS = ["min_value", "max_value", "mean_value", "median_value"]
_CONDITION_CATEGORIES = ["racecourse", "race_class_name"]


def profile_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact summary statistics and data quality counts for each feature.

    Returns one row per feature, even for empty input. Infinite values are counted in `inf_count`
    and excluded from all other statistics.
    """
    number = col("number")
    is_infinite = F.abs(number).eqNullSafe(float("inf"))
    placeholder_df = local_table(
        df.sparkSession,
        [(name, None, None, 0) for name in (*numeric_cols, *categorical_cols)],
        "feature string, number double, category string, count bigint",
    )
    counts_df = (
        count_values(df, numeric_cols, categorical_cols)
        .unionByName(placeholder_df)
        .withColumns(
            {
                "number": when(~is_infinite, number),
                "count": when(is_infinite, 0).otherwise(col("count")),
                "inf_count": when(is_infinite, col("count")).otherwise(0),
            }
        )
    )
    missing_count = count_rows_where(~is_value())
    zero_count = count_rows_where(number == 0)
    return (
        rank_values(counts_df)
        .groupBy("feature")
        .agg(
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            distributions.mean().alias("mean_value"),
            distributions.median().alias("median_value"),
            missing_count.alias("missing_count"),
            try_divide(missing_count, F.sum("count")).alias("missing_rate"),
            zero_count.alias("zero_count"),
            try_divide(zero_count, F.sum("count")).alias("zero_rate"),
            count_if(is_value()).alias("unique_count"),
            F.sum("inf_count").alias("inf_count"),
            count_rows_where(number <= 0).alias("nonpositive_count"),
        )
        .withColumn("kind", distributions.feature_kind(categorical_cols))
    )


def history_count_stats(history_df: DataFrame) -> DataFrame:
    """Profile the history counts and flags: summary statistics, missing values and zeros."""
    return profile_features(history_df, HISTORY_COUNTS + HISTORY_FLAGS).select(
        "feature",
        *_SUMMARY_STAT_COLUMNS,
        "missing_count",
        "missing_rate",
        "zero_count",
        "zero_rate",
    )


def distance_rate_stats(rates_df: DataFrame) -> DataFrame:
    """Compare the exact-distance and distance-band rates, including the drop in missing rate."""
    is_existing = col("feature") == "distance_top3_rate"
    profile_df = profile_features(
        rates_df, ["distance_top3_rate", "distance_band_top3_rate"]
    )
    comparison_df = profile_df.agg(
        collect_list(struct(*profile_df.columns)).alias("features"),
        F.max(when(is_existing, col("missing_rate"))).alias("existing_rate"),
    )
    return comparison_df.select(inline("features"), "existing_rate").select(
        when(is_existing, "Existing").otherwise("Experimental").alias("version"),
        "feature",
        *_SUMMARY_STAT_COLUMNS,
        "missing_count",
        "missing_rate",
        (col("existing_rate") - col("missing_rate")).alias(
            "missing_rate_improvement_points"
        ),
    )


def race_condition_stats(runs: DataFrame) -> DataFrame:
    """Profile the four race condition features of accepted runs, including invalid field sizes."""
    divides_by_zero = col("gate_number").isNotNull() & (col("field_size") == 0)
    ratio = when(divides_by_zero, float("inf")).otherwise(relative_horse_number())
    profile_df = profile_features(
        runs.withColumn("relative_horse_number", ratio),
        ["field_size", "relative_horse_number"],
        _CONDITION_CATEGORIES,
    )
    count_cols = ["missing_count", "unique_count", "inf_count", "nonpositive_count"]
    return profile_df.select("feature", "kind", *_SUMMARY_STAT_COLUMNS, *count_cols)


def race_condition_category_counts(conditions_df: DataFrame) -> DataFrame:
    """Return the row count and share of every racecourse and race class, including rare ones."""
    filled_df = conditions_df.fillna(MISSING_CATEGORY, _CONDITION_CATEGORIES)
    counts_df = materialize(count_values(filled_df, [], _CONDITION_CATEGORIES))
    total_rows = (
        counts_df.filter(col("feature") == "racecourse").agg(F.sum("count")).first()[0]
    )
    return counts_df.select(
        "feature",
        "category",
        col("count").alias("row_count"),
        try_divide("count", lit(total_rows)).alias("rate"),
    )


def distance_band_distribution(df: DataFrame) -> DataFrame:
    """Return the row count and share of each of the ten distance bands, including empty ones."""

    def build_band_stats(band_index: int, name: str) -> Column:
        row_count = count_if(col("band") == band_index)
        rate = try_divide(row_count, count("band"))
        return struct(
            lit(name).alias("distance_band"),
            row_count.alias("row_count"),
            rate.alias("rate"),
        )

    bands_df = df.select(distance_band(col("distance_m")).alias("band"))
    return _aggregate_to_rows(
        bands_df, [build_band_stats(*band) for band in enumerate(DISTANCE_BANDS)]
    )


def count_missing_values(
    df: DataFrame, features: FeatureSet = BASE_FEATURES
) -> DataFrame:
    """Count the missing values that need imputation, per feature and in total ('all')."""

    def build_missing_stats(label: str, columns: Sequence[str]) -> Column:
        non_null_counts = [count(name) for name in columns]
        cell_count = count("*") * len(columns)
        return struct(
            lit(label).alias("feature"),
            cell_count.alias("cell_count"),
            (cell_count - sum(non_null_counts)).alias("missing_count"),
            (array_min(array(*non_null_counts)) > 0).alias("trainable"),
        )

    agg_structs = [build_missing_stats(name, [name]) for name in features.names] + [
        build_missing_stats("all", features.names)
    ]
    missing_rate = try_divide("missing_count", "cell_count").alias("missing_rate")
    return _aggregate_to_rows(df, agg_structs).select(
        "feature", "cell_count", "missing_count", missing_rate, "trainable"
    )


def audit_stored_history(history_df: DataFrame) -> DataFrame:
    """Count rows whose stored history features are inconsistent with the recomputed counts."""

    def build_mismatch_counts(
        check_name: str, count_col: str, feature_col: str
    ) -> Column:
        has_history = col(count_col) > 0
        has_value = col(feature_col).isNotNull()
        return struct(
            lit(check_name).alias("check_name"),
            count_if(has_value & ~has_history).alias("value_without_history"),
            count_if(has_history & ~has_value).alias("history_without_value"),
        )

    audits_df = _aggregate_to_rows(
        history_df,
        [build_mismatch_counts(name, *cols) for name, cols in HISTORY_AUDITS.items()],
    )
    mismatch_count = col("value_without_history") + col("history_without_value")
    return audits_df.withColumns(
        {"mismatch_count": mismatch_count, "passed": mismatch_count == 0}
    )


def approximate_profile(
    df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Compute exact null counts, min, max and mean, plus approximate medians and distinct counts.

    Uses a single scan and shuffles only fixed-size sketches, regardless of cardinality.
    """

    def build_column_stats(name: str) -> Column:
        value = col(name)
        number = (
            value.cast("double") if name in numeric_cols else lit(None).cast("double")
        )
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        return struct(
            lit(name).alias("column_name"),
            count_if(value.isNull()).alias("missing_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            avg(number).alias("mean_value"),
            percentile_approx(number, 0.5, MEDIAN_SKETCH_ACCURACY).alias(
                "approx_median"
            ),
        )

    return _aggregate_to_rows(
        df, [build_column_stats(name) for name in (*numeric_cols, *text_cols)]
    )


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass and return each struct as a row."""
    return df.agg(array(*agg_structs).alias("figures")).select(inline("figures"))
