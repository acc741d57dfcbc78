"""Imputation, standardisation and category indexing, fitted on training rows only.

MLlib's transformers use an approximate median and the sample standard deviation, cannot impute
strings, and scan the table once per step and fold. This module computes exact statistics for all
features and folds in one scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    lit,
    nullifzero,
    octet_length,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from podium.functions.racing import target
from podium.operators import distributions
from podium.operators.distributions import (
    VALUE_COLUMNS,
    count_values,
    is_value,
    rank_values,
    count_rows_where,
)
from podium.operators.splits import Fold, explode_by_fold
from podium.schema import RUNNER_KEY, FeatureSet
from podium.session import BROADCAST_THRESHOLD_BYTES, materialize

# Number of quantiles used as tree split candidates, taken over both rows and distinct values.
BIN_QUANTILES = 32
MAX_BIN_EDGES = 2 * BIN_QUANTILES

STATISTICS_COLUMNS = [
    "feature",
    "kind",
    "fill_number",
    "mean_value",
    "scale_value",
    "fill_category",
    "category_count",
]


def index_column(feature: str) -> str:
    return f"{feature}_index"


@dataclass(frozen=True)
class Preparation:
    """Preprocessing parameters fitted on each fold's training rows.

    `learned` holds one `compute_feature_statistics` row per fold and feature. Categories stay in a
    DataFrame (fold, feature, category, index) because their cardinality grows with the data.
    """

    features: FeatureSet
    folds: Sequence[Fold]
    learned: Mapping[tuple[int, str], Row]
    categories: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, features: FeatureSet, folds: Sequence[Fold]
    ) -> "Preparation":
        ranked_df = materialize(rank_training_values(rows, features, folds))
        stats = {
            (row.fold, row.feature): row
            for row in compute_feature_statistics(ranked_df, features).collect()
        }
        categories = ranked_df.filter(col("category").isNotNull()).select(
            "fold",
            "feature",
            "category",
            col("values_before").cast("int").alias("index"),
        )
        return cls(features, folds, stats, categories)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Preprocess each row once for every fold that uses it.

        Numeric features are imputed and standardised. Categorical features are imputed and replaced
        by their category index, which is null for categories unseen in training.
        """
        numeric_cols = [
            self._standardised(name).alias(name) for name in self.features.numeric
        ]
        categorical_cols = [
            coalesce(name, self._per_fold(name, "fill_category")).alias(name)
            for name in self.features.categorical
        ]
        passthrough_cols = ["fold", "is_train", *RUNNER_KEY]
        prepared_df = explode_by_fold(rows, self.folds).select(
            *passthrough_cols,
            target().alias("target"),
            *numeric_cols,
            *categorical_cols,
        )
        for name in self.features.categorical:
            prepared_df = prepared_df.join(self._indexes(name), ["fold", name], "left")
        index_cols = map(index_column, self.features.categorical)
        return prepared_df.select(
            *passthrough_cols, "target", *self.features.numeric, *index_cols
        )

    def _standardised(self, feature: str) -> Column:
        imputed = coalesce(feature, self._per_fold(feature, "fill_number"))
        centred = imputed - self._per_fold(feature, "mean_value")
        return centred / self._per_fold(feature, "scale_value")

    def _per_fold(self, feature: str, statistic: str) -> Column:
        value = lit(self.learned[self.folds[0].number, feature][statistic])
        for fold in self.folds[1:]:
            fold_value = self.learned[fold.number, feature][statistic]
            value = when(col("fold") == fold.number, fold_value).otherwise(value)
        return value

    def _indexes(self, feature: str) -> DataFrame:
        lookup_df = self.categories.filter(col("feature") == feature).select(
            "fold",
            col("category").alias(feature),
            col("index").alias(index_column(feature)),
        )
        size_bytes = sum(
            self.learned[fold.number, feature].category_bytes for fold in self.folds
        )
        return (
            broadcast(lookup_df)
            if size_bytes <= BROADCAST_THRESHOLD_BYTES
            else lookup_df
        )


def rank_training_values(
    rows: DataFrame, features: FeatureSet, folds: Sequence[Fold]
) -> DataFrame:
    """Count and rank the feature values in each fold's training rows.

    Folds are nested, so rows are pre-aggregated by period and only the counts are copied per fold.
    """
    train_ends = sorted(fold.train_end for fold in folds)
    period_end = coalesce(
        *[when(col("race_date") <= lit(end), lit(end)) for end in train_ends]
    )
    periods_df = rows.filter(col("race_date") <= lit(train_ends[-1])).withColumn(
        "race_date", period_end
    )
    counts = count_values(
        periods_df, features.numeric, features.categorical, ["race_date"]
    )
    fold_counts = explode_by_fold(counts, folds).filter("is_train")
    totals = fold_counts.groupBy("fold", *VALUE_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    return rank_values(totals, ["fold"])


def compute_feature_statistics(ranked_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute `STATISTICS_COLUMNS`, bin edges (`cuts`) and `category_bytes` by fold and feature."""
    number = col("number")
    deviation = number - try_divide("sum_total", "rows_total")
    mode_sort_key = when(is_value(), struct(-col("count"), "category"))
    is_bin_edge = _crosses_quantile("rows", col("count")) | _crosses_quantile(
        "values", lit(1)
    )
    stats_df = ranked_df.groupBy("fold", "feature").agg(
        distributions.median().alias("fill_number"),
        distributions.mean().alias("given_mean"),
        F.sum(col("count") * deviation * deviation).alias("given_squares"),
        count_rows_where(is_value()).alias("given"),
        F.sum("count").alias("all"),
        (F.min(number) == F.max(number)).alias("constant"),
        F.min(mode_sort_key)["category"].alias("fill_category"),
        nullifzero(count("category")).alias("category_count"),
        zeroifnull(F.sum(octet_length("category") + 32)).alias("category_bytes"),
        sort_array(collect_list(when(is_bin_edge, number))).alias("cuts"),
    )
    # The variance after imputation combines two groups: non-null rows and rows set to the median.
    null_rate = 1 - col("given") / col("all")
    delta = col("fill_number") - col("given_mean")
    variance = (col("given_squares") + col("given") * null_rate * delta * delta) / col(
        "all"
    )
    is_constant = col("constant")
    return stats_df.withColumns(
        {
            "kind": distributions.feature_kind(features.categorical),
            "mean_value": when(is_constant, col("fill_number")).otherwise(
                col("given_mean") + null_rate * delta
            ),
            "scale_value": when(is_constant | (variance == 0), 1.0).otherwise(
                sqrt(variance)
            ),
        }
    ).select("fold", *STATISTICS_COLUMNS, "cuts", "category_bytes")


def find_unseen_categories(
    rows: DataFrame, features: FeatureSet, split: Fold
) -> DataFrame:
    """Return categories that first appear after the training period, with their test frequency."""
    categorical_cols = list(features.categorical)
    unpivoted_df = rows.unpivot(
        ["race_id", "race_date"], categorical_cols, "feature", "category"
    )
    is_test = ~split.trains_on()
    return (
        unpivoted_df.dropna(subset="category")
        .groupBy("feature", "category")
        .agg(
            count("*").alias("test_rows"),
            count_distinct(when(is_test, col("race_id"))).alias("test_races"),
            F.min("race_date").alias("first_date"),
        )
        .filter(col("first_date") > lit(split.train_end))
        .withColumn("test_rate", col("test_rows") / rows.filter(is_test).count())
    )


def _crosses_quantile(measure: str, increment: Column) -> Column:
    def quantile_index(position: Column) -> Column:
        return floor(try_divide(position * BIN_QUANTILES, f"{measure}_total"))

    prior_total = col(f"{measure}_before")
    return quantile_index(prior_total + increment) > quantile_index(prior_total)
