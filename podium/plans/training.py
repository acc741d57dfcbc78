"""Jobs that train, score and evaluate the official logistic model and its majority baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from podium.functions.racing import predicted_target, target
from podium.models import saved
from podium.models.catalog import LOGISTIC_REGRESSION, MAJORITY_BASELINE, measure_scores
from podium.models.design import Design
from podium.models.mllib import fit_logistic, logistic_regression
from podium.operators.metrics import BASELINE, CONFUSION_COLUMNS, METRICS
from podium.operators.splits import (
    FIXED_SPLIT,
    TRAIN_RATIO,
    ValidatedFolds,
    build_validated_fixed_split,
    majority_class,
)
from podium.operators.validation import check_training_input
from podium.schema import BASE_FEATURES, FINAL_FEATURES, RUNNER_KEY, FeatureSet
from podium.session import run_concurrently
from podium.sources.tables import (
    Source,
    latest_version,
    open_input,
    write_result,
    write_table,
)


def validate_and_split(
    df: DataFrame, features: FeatureSet, train_ratio: float
) -> ValidatedFolds:
    """Validate the training input and return its validated fixed train/test split."""
    tasks = [
        lambda: check_training_input(df, features),
        lambda: build_validated_fixed_split(df, train_ratio),
    ]
    return run_concurrently(df.sparkSession, tasks)[1]


def fixed_split_design(
    df: DataFrame,
    features: FeatureSet = BASE_FEATURES,
    train_ratio: float = TRAIN_RATIO,
) -> Design:
    """Build a `Design` for training on earlier race days and scoring later ones."""
    return Design.build(
        df, validate_and_split(df, features, train_ratio), {BASELINE: features}
    )


def train_base_model(
    spark: SparkSession, data: Source, output: str, *, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Train the 16-feature logistic model on earlier race days and score later ones.

    Writes `predictions`, and `evaluation` with the metrics of the model and the baseline.
    """
    design = fixed_split_design(
        open_input(spark, data, output), BASE_FEATURES, train_ratio
    )
    split = design.folds.descriptions[FIXED_SPLIT]
    predictions_df = _build_prediction_table(
        design.score(logistic_regression), RUNNER_KEY, split
    )
    stored_df = write_table(predictions_df, f"{output}/predictions")
    write_result(_evaluate_against_baseline(stored_df, split), f"{output}/evaluation")
    return stored_df


def train_final_model(
    spark: SparkSession, data: Source, model: str, *, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Train the official 20-feature logistic model on earlier race days; return its coefficients.

    The model is saved at `model` with its fitted preprocessing, feature list and split metadata.
    """
    design = fixed_split_design(
        open_input(spark, data, model), FINAL_FEATURES, train_ratio
    )
    model_df = saved.build_model_table(
        latest_version(spark, model) + 1,
        fit_logistic(design.rows, design.trials[0]),
        design.preparation,
        design.folds.descriptions[FIXED_SPLIT],
    )
    return saved.list_coefficients(write_table(model_df, model))


def score_final_model(
    spark: SparkSession,
    data: Source,
    model: str,
    output: str,
    *,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Score the held-out race days with the saved model, which must match the data's split.

    Writes `predictions`, which include the 20 features.
    """
    return _score_held_out(open_input(spark, data, output), model, output, train_ratio)[
        0
    ]


def evaluate_final_model(
    spark: SparkSession,
    data: Source,
    model: str,
    output: str,
    *,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Evaluate the saved model against the majority baseline on the held-out race days.

    Writes `predictions` and `evaluation`.
    """
    predictions_df, split = _score_held_out(
        open_input(spark, data, output), model, output, train_ratio
    )
    return write_result(
        _evaluate_against_baseline(predictions_df, split), f"{output}/evaluation"
    )


def _score_held_out(
    df: DataFrame, model: str, output: str, train_ratio: float
) -> tuple[DataFrame, Row]:
    split = validate_and_split(df, FINAL_FEATURES, train_ratio).descriptions[
        FIXED_SPLIT
    ]
    scorer = saved.Scorer.load(saved.load_current_model(df.sparkSession, model, split))
    held_out_df = df.filter(col("race_date") > lit(split.train_end_date))
    columns = FINAL_FEATURES.table_columns
    scored_df = scorer.score(held_out_df.select(*columns, target().alias("target")))
    predictions_df = _build_prediction_table(scored_df, columns, split)
    row_count = split.validation_rows
    return (
        write_table(predictions_df, f"{output}/predictions", about_rows=row_count),
        split,
    )


def _build_prediction_table(
    scored_df: DataFrame, columns: Sequence[str], split: Row
) -> DataFrame:
    majority_label = majority_class(split.train_rows, split.train_positives)
    return scored_df.select(
        *columns,
        "target",
        predicted_target().alias("predicted_target"),
        lit(majority_label).alias("baseline_predicted_target"),
        "top3_probability",
    )


def _evaluate_against_baseline(predictions_df: DataFrame, split: Row) -> DataFrame:
    probability_columns = [
        col("top3_probability").alias(LOGISTIC_REGRESSION),
        col("baseline_predicted_target").alias(MAJORITY_BASELINE),
    ]
    scores_df = predictions_df.unpivot(
        "target", probability_columns, "model", "top3_probability"
    )
    train_rows = lit(split.train_rows).cast("bigint").alias("train_rows")
    return measure_scores(scores_df, ["model"]).select(
        "model", *METRICS, *CONFUSION_COLUMNS, train_rows, "evaluation_rows"
    )
