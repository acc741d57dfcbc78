"""Logistic model persistence: one row per model with preprocessing, weights and split metadata.

    model_id, feature_columns, train_rows, train_start, train_end, evaluation_start, evaluation_end,
    intercept,
    numeric_terms   array<struct<feature, median, mean, scale, weight>>
    category_terms  array<struct<feature, category, is_mode, weight>>

Models are stored as plain data, so they can be read from any session and queried with SQL. Scoring
takes one column expression plus one lookup join per categorical feature.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from podium.errors import ModelError, PodiumError
from podium.functions.racing import predicted_target, log_odds_to_probability
from podium.models.mllib import LogisticFit
from podium.models.preparation import Preparation, index_column
from podium.operators.splits import FIXED_SPLIT
from podium.operators.validation import require_columns
from podium.schema import FINAL_FEATURES
from podium.session import BROADCAST_THRESHOLD_BYTES, local_table
from podium.sources.tables import read_table

log = logging.getLogger(__name__)

# Maps each split metadata column of a model to its source field in the split summary.
SPLIT_METADATA_FIELDS = {
    "train_rows": "train_rows",
    "train_start": "train_start_date",
    "train_end": "train_end_date",
    "evaluation_start": "validation_start_date",
    "evaluation_end": "validation_end_date",
}
MODEL_COLUMNS = [
    "model_id",
    "feature_columns",
    *SPLIT_METADATA_FIELDS,
    "intercept",
    "numeric_terms",
    "category_terms",
]


def build_model_table(
    model_id: int, fit: LogisticFit, preparation: Preparation, split: Row
) -> DataFrame:
    """Build a one-row table for a model fitted on the fixed split, which `split` summarises."""
    stats = {
        name: preparation.learned[FIXED_SPLIT, name]
        for name in preparation.features.names
    }
    numeric_terms = [
        struct(
            lit(name).alias("feature"),
            lit(stats[name].fill_number).alias("median"),
            lit(stats[name].mean_value).alias("mean"),
            lit(stats[name].scale_value).alias("scale"),
            lit(weight).alias("weight"),
        )
        for name, weight in fit.numeric.items()
    ]
    weights_df = local_table(
        preparation.categories.sparkSession,
        [
            (name, index, stats[name].fill_category, weight)
            for name in preparation.features.categorical
            for index, weight in enumerate(fit.categorical.get(index_column(name), []))
        ],
        "feature string, index int, mode string, weight double",
    )
    is_mode = (col("category") == col("mode")).alias("is_mode")
    terms = sort_array(collect_list(struct("feature", "category", is_mode, "weight")))
    return (
        preparation.categories.join(weights_df, ["feature", "index"])
        .agg(terms.alias("category_terms"))
        .withColumns(
            {
                **{
                    field: lit(split[split_field])
                    for field, split_field in SPLIT_METADATA_FIELDS.items()
                },
                "train_rows": lit(split.train_rows).cast("bigint"),
                "model_id": lit(model_id).cast("bigint"),
                "feature_columns": lit(list(preparation.features.names)),
                "intercept": lit(fit.intercept),
                "numeric_terms": array(*numeric_terms),
            }
        )
        .select(*MODEL_COLUMNS)
    )


def list_coefficients(models: DataFrame) -> DataFrame:
    """Return one row per term: 'intercept', a numeric feature name, or '{feature}={category}'."""

    def build_term(name: Column, weight: Column) -> Column:
        return struct(name.alias("term"), weight.alias("coefficient"))

    terms = concat(
        array(build_term(lit("intercept"), col("intercept"))),
        transform("numeric_terms", lambda t: build_term(t.feature, t.weight)),
        transform(
            "category_terms",
            lambda t: build_term(concat_ws("=", t.feature, t.category), t.weight),
        ),
    )
    return models.select(inline(terms), *SPLIT_METADATA_FIELDS)


def has_final_features() -> Column:
    return col("feature_columns").eqNullSafe(lit(list(FINAL_FEATURES.names)))


def compare_with_split(models: DataFrame, split: Row) -> DataFrame:
    """List each model's fields that do not match the final features or the split summary."""
    checks = {"feature_columns": has_final_features()}
    for field, split_field in SPLIT_METADATA_FIELDS.items():
        checks[field] = col(field).eqNullSafe(lit(split[split_field]))
    mismatches = array_compact(
        array(*[when(~is_match, field) for field, is_match in checks.items()])
    )
    return models.select(
        "model_id",
        lit(split.train_rows).cast("bigint").alias("current_train_rows"),
        lit(split.train_end_date).alias("current_train_end"),
        mismatches.alias("mismatches"),
        (size(mismatches) == 0).alias("up_to_date"),
    )


def load_current_model(spark: SparkSession, location: str, split: Row) -> DataFrame:
    """Load the latest model at `location`. It must match the final features and `split`."""
    try:
        models = read_table(spark, location)
        require_columns(models, MODEL_COLUMNS, location)
        latest = compare_with_split(models, split).orderBy(desc("model_id")).first()
    except (PodiumError, PySparkException, Py4JJavaError) as error:
        raise ModelError(f"there is no readable model at {location}") from error
    if latest is None:
        raise ModelError(f"there is no readable model at {location}")
    if latest.mismatches:
        raise ModelError(
            f"retrain the model, which disagrees in {', '.join(latest.mismatches)}"
        )
    return models.filter(col("model_id") == latest.model_id)


@dataclass(frozen=True)
class Scorer:
    """Scores 20-feature rows with saved models, joining category weights from a lookup table."""

    models: Sequence[Row]
    category_terms: DataFrame

    @classmethod
    def load(cls, saved_models: DataFrame, newest_only: bool = False) -> "Scorer":
        """Load models that use exactly the final features and log a warning for the rest."""
        require_columns(saved_models, MODEL_COLUMNS, "the saved models")
        candidates = saved_models.select(
            "model_id",
            "intercept",
            "numeric_terms",
            F.filter("category_terms", lambda term: term.is_mode).alias("modes"),
            octet_length(to_json("category_terms")).alias("category_bytes"),
            has_final_features().alias("usable"),
        ).collect()
        if rejected_ids := sorted(
            model.model_id for model in candidates if not model.usable
        ):
            log.warning(
                "refused saved models with another feature list: %s", rejected_ids
            )
        models = sorted(
            (model for model in candidates if model.usable), key=lambda m: m.model_id
        )
        models = models[-1:] if newest_only else models
        selected_df = saved_models.filter(
            col("model_id").isin([model.model_id for model in models])
        )
        return cls(models, selected_df.select("model_id", inline("category_terms")))

    def score(self, rows: DataFrame) -> DataFrame:
        """Score each row per model, adding `model_id`, `top3_probability`, `predicted_target`."""
        categorical_cols = FINAL_FEATURES.categorical
        imputed_schema = ", ".join(f"filled_{name} string" for name in categorical_cols)
        partial_scores = array(*map(_score_numeric_terms, self.models))
        scored_df = rows.select(
            "*",
            inline(
                partial_scores.cast(
                    f"array<struct<model_id bigint, log_odds double, {imputed_schema}>>"
                )
            ),
        )
        can_broadcast = (
            sum(model.category_bytes for model in self.models)
            <= BROADCAST_THRESHOLD_BYTES
        )
        for name in categorical_cols:
            weights_df = self.category_terms.filter(col("feature") == name).selectExpr(
                "model_id", f"category AS filled_{name}", f"weight AS weight_{name}"
            )
            lookup_df = broadcast(weights_df) if can_broadcast else weights_df
            scored_df = scored_df.join(
                lookup_df, ["model_id", f"filled_{name}"], "left"
            )
        log_odds = sum(
            (zeroifnull(f"weight_{name}") for name in categorical_cols), col("log_odds")
        )
        return scored_df.select(
            *rows.columns,
            "model_id",
            log_odds_to_probability(log_odds).alias("top3_probability"),
        ).withColumn("predicted_target", predicted_target())


def _score_numeric_terms(model: Row) -> Column:
    """Return a struct of the model ID, log odds without category terms, and imputed categories."""
    terms = [
        (coalesce(term.feature, lit(term.median)) - term.mean)
        * term.weight
        / term.scale
        for term in model.numeric_terms
    ]
    modes = {term.feature: term.category for term in model.modes}
    imputed = [
        coalesce(name, lit(modes.get(name))) for name in FINAL_FEATURES.categorical
    ]
    return struct(lit(model.model_id), sum(terms, lit(model.intercept)), *imputed)
