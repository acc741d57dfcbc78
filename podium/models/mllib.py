"""Train and score logistic regression and other MLlib classifiers on preprocessed rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, get, lit, when, zeroifnull

from podium.functions.racing import log_odds_to_probability
from podium.models import newton
from podium.models.design import Classifier, Trial, trial_by_trial
from podium.session import run_concurrently

MAX_ITERATIONS = 1500

# The solver's gradient tolerance is TOLERANCE / sqrt(row count). A single-row category affects the
# gradient on that scale, so the precision of its coefficient is independent of table size.
TOLERANCE = 2e-5

# Below this many rows per task, scheduling overhead exceeds compute time in each iteration.
MIN_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients of preprocessed features: one per numeric column, an array per index column."""

    intercept: float
    numeric: dict[str, float]
    categorical: dict[str, np.ndarray]

    def probability(self) -> Column:
        terms = [col(name) * weight for name, weight in self.numeric.items()]
        for name, weights in self.categorical.items():
            weight_array = from_json(lit(str(weights.tolist())), "array<double>")
            terms.append(zeroifnull(get(weight_array, name)))
        return log_odds_to_probability(sum(terms, lit(self.intercept)))


def with_feature_vector(rows: DataFrame, trial: Trial) -> DataFrame:
    """Add a `features` vector of numeric features followed by one-hot encoded categories."""
    # Unseen categories map to the last index, which the encoder drops, so they encode as all zeros.
    slots = {
        f"{name}_slot": coalesce(name, lit(count)).alias(
            f"{name}_slot",
            metadata={"ml_attr": {"type": "nominal", "num_vals": count + 1}},
        )
        for name, count in trial.category_counts.items()
    }
    indicators = [f"{name}_indicators" for name in trial.category_counts]
    if slots:
        rows = rows.select("*", *slots.values())
        rows = (
            OneHotEncoder(inputCols=list(slots), outputCols=indicators)
            .fit(rows)
            .transform(rows)
        )
    assembler = VectorAssembler(
        inputCols=[*trial.cuts, *indicators], outputCol="features"
    )
    return assembler.transform(rows)


def fit_logistic(rows: DataFrame, trial: Trial) -> LogisticFit:
    """Fit an L2-regularised logistic regression with balanced class weights.

    The objective is half the sum of squared coefficients plus the total weighted log loss. The
    weights sum to the row count n, so this matches MLlib's objective with `regParam` = 1/n.
    """
    n = trial.train_rows
    positives = trial.train_positives
    class_count = when(col("target") == 1, positives).otherwise(n - positives)
    weight = n / 2 / class_count
    train_df = rows.filter("is_train").coalesce(math.ceil(n / MIN_ROWS_PER_TASK))
    model = LogisticRegression(
        labelCol="target",
        weightCol="class_weight",
        regParam=1 / n,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE / math.sqrt(n),
    ).fit(with_feature_vector(train_df.withColumn("class_weight", weight), trial))
    return _build_logistic_fit(trial, model.coefficients.toArray(), model.intercept)


def _build_logistic_fit(
    trial: Trial, coefficients: np.ndarray, intercept: float
) -> LogisticFit:
    sizes = [len(trial.cuts), *trial.category_counts.values()]
    numeric, *categorical = np.split(coefficients, np.cumsum(sizes)[:-1])
    # Every training row sets one indicator per feature, so moving a feature's mean weight into the
    # intercept leaves the loss unchanged and can only lower the penalty. The solver converges
    # slowest in this direction, which determines the scores of unseen categories.
    return LogisticFit(
        intercept=float(intercept + sum(weights.mean() for weights in categorical)),
        numeric=dict(zip(trial.cuts, numeric.tolist())),
        categorical={
            name: w - w.mean() for name, w in zip(trial.category_counts, categorical)
        },
    )


def logistic_regression(rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Fit and score each trial using the `fit_logistic` objective.

    Trials with few features and too many rows for one task share scans in the Newton solver.
    """
    trials_by_solver = {}
    for trial in trials:
        use_newton = (
            trial.train_rows > MIN_ROWS_PER_TASK and trial.width <= newton.MAX_WIDTH
        )
        trials_by_solver.setdefault(
            _score_with_newton if use_newton else _score_with_mllib, []
        ).append(trial)
    jobs = [partial(solver, rows, batch) for solver, batch in trials_by_solver.items()]
    return reduce(DataFrame.unionByName, run_concurrently(rows.sparkSession, jobs))


@trial_by_trial
def _score_with_mllib(rows: DataFrame, trial: Trial) -> DataFrame:
    return trial.scores(
        rows.filter("is_scored"), fit_logistic(rows, trial).probability()
    )


def _score_with_newton(rows: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    def score_trial(trial: Trial, solution: np.ndarray) -> DataFrame:
        scoring_df = rows.filter(col("is_scored") & (col("fold") == trial.fold))
        return trial.scores(
            scoring_df,
            _build_logistic_fit(trial, solution[:-1], solution[-1]).probability(),
        )

    return reduce(
        DataFrame.unionByName, map(score_trial, trials, newton.solve(rows, trials))
    )


def mllib_classifier(estimator: Estimator) -> Classifier:
    """Wrap a probabilistic MLlib classifier for model comparison and cross-validation."""

    def fit_and_score(rows: DataFrame, trial: Trial) -> DataFrame:
        features_df = with_feature_vector(rows, trial).withColumn(
            "label", col("target")
        )
        model = estimator.copy().fit(features_df.filter("is_train"))
        scored_df = model.transform(features_df.filter("is_scored"))
        return trial.scores(scored_df, vector_to_array(col("probability"))[1])

    return trial_by_trial(fit_and_score)
