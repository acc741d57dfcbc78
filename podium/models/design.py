"""Experiment setup shared by all classifiers: validated folds, prepared rows and trials."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from podium.errors import ModelError
from podium.models.preparation import Preparation, index_column
from podium.operators.splits import ValidatedFolds
from podium.schema import RUNNER_KEY, FeatureSet
from podium.session import BROADCAST_THRESHOLD_BYTES, run_concurrently, stage

SEED = 42

# Every task gets a copy of the model, which has about one parameter per prepared column.
MAX_PREPARED_COLUMNS = BROADCAST_THRESHOLD_BYTES // 8

SCORED_ROW_COLUMNS = ["fold", *RUNNER_KEY, "is_train", "target"]


@dataclass(frozen=True)
class Trial:
    """A single model fit: one feature set version on one fold.

    `cuts` maps each prepared numeric column to its bin edges, and `category_counts` each index
    column to its number of training categories. Both omit features with no training values.
    """

    version: str
    fold: int
    train_rows: int
    train_positives: int
    validation_rows: int
    cuts: Mapping[str, np.ndarray]
    category_counts: Mapping[str, int]

    def __post_init__(self):
        if not 0 < self.width <= MAX_PREPARED_COLUMNS:
            raise ModelError(
                f"a model takes 1 to {MAX_PREPARED_COLUMNS} columns, not {self.width}"
            )

    @property
    def width(self) -> int:
        """The number of prepared columns: numeric features plus one indicator per category."""
        return len(self.cuts) + sum(self.category_counts.values())

    @property
    def columns(self) -> list[str]:
        return [*self.cuts, *self.category_counts]

    @property
    def code_counts(self) -> list[int]:
        """The number of codes per column. A categorical column's last code means 'unseen'."""
        return [
            size + 1
            for size in (*map(len, self.cuts.values()), *self.category_counts.values())
        ]

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.code_counts))

    def values(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return a batch's numeric features and category indexes, shaped (columns, rows)."""
        numeric_values = [batch[name].to_numpy() for name in self.cuts]
        category_indexes = [
            batch[name].fill_null(count).to_numpy()
            for name, count in self.category_counts.items()
        ]
        return np.array([*numeric_values, *category_indexes], float)

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Encode `values` as compact bin and category indexes for building histograms."""
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.cuts.values(), values)
        ]
        return np.array([*bins, *values[len(bins) :]], self.code_type)

    def scores(self, df: DataFrame, probability: Column) -> DataFrame:
        """Project prepared rows and their probability to the common classifier output schema."""
        return df.select(
            *SCORED_ROW_COLUMNS,
            lit(self.version).alias("version"),
            probability.alias("top3_probability"),
        )


# A classifier fits every trial on its fold's `is_train` rows and scores its `is_scored` rows.
Classifier = Callable[[DataFrame, Sequence[Trial]], DataFrame]


def trial_by_trial(
    fit_and_score: Callable[[DataFrame, Trial], DataFrame],
) -> Classifier:
    """Wrap a single-trial function as a classifier that runs the trials concurrently."""

    def run_trials(df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        jobs = [
            partial(fit_and_score, df.filter(col("fold") == t.fold), t) for t in trials
        ]
        return reduce(DataFrame.unionByName, run_concurrently(df.sparkSession, jobs))

    return run_trials


@dataclass(frozen=True)
class Design:
    """A dataset prepared once and reused by all models, versions and folds being compared.

    Each row has a unique `row_id` and a `row_hash`. The hash is independent of row order, so it
    is the source of all per-row randomness.
    """

    rows: DataFrame
    folds: ValidatedFolds
    trials: Sequence[Trial]
    preparation: Preparation

    @classmethod
    def build(
        cls, df: DataFrame, folds: ValidatedFolds, versions: Mapping[str, FeatureSet]
    ) -> "Design":
        """Prepare all features once and build the trials. Each version is a subset of columns."""
        preparation = Preparation.fit(
            df, FeatureSet.union(versions.values()), folds.folds
        )
        id_cols = {
            "row_id": monotonically_increasing_id(),
            "row_hash": xxhash64(*RUNNER_KEY),
        }
        prepared = stage(
            preparation.apply(df).withColumns(id_cols), partition_by=["fold"]
        )
        trials = [
            _build_trial(
                version, features, folds.descriptions[fold.number], preparation
            )
            for version, features in versions.items()
            for fold in folds.folds
        ]
        return cls(
            prepared.withColumn("is_scored", ~col("is_train")),
            folds,
            trials,
            preparation,
        )

    def score(
        self, classifier: Classifier, training_rows_too: bool = False
    ) -> DataFrame:
        df = (
            self.rows.withColumn("is_scored", lit(True))
            if training_rows_too
            else self.rows
        )
        return classifier(df, self.trials)


def _build_trial(
    version: str, features: FeatureSet, fold_stats: Row, preparation: Preparation
) -> Trial:
    feature_stats = [
        preparation.learned[fold_stats.fold, name] for name in features.names
    ]
    return Trial(
        version=version,
        fold=fold_stats.fold,
        train_rows=fold_stats.train_rows,
        train_positives=fold_stats.train_positives,
        validation_rows=fold_stats.validation_rows,
        cuts={
            row.feature: (np.array(row.cuts) - row.mean_value) / row.scale_value
            for row in feature_stats
            if row.cuts
        },
        category_counts={
            index_column(row.feature): row.category_count
            for row in feature_stats
            if row.category_count
        },
    )
