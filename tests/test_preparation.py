import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from podium.errors import DataError, ModelError
from podium.models.mllib import with_feature_vector
from podium.models.preparation import Preparation
from podium.operators.splits import Fold
from podium.operators.validation import check_training_input
from podium.plans.training import fixed_split_design
from podium.schema import BASE_FEATURES
from tests.helpers import (
    collect_column,
    learnable_runners,
    make_runner,
    make_runners_df,
)


def test_feature_vectors_match_reference_preprocessing(design, by_hand):
    vectors = collect_column(
        with_feature_vector(design.rows, design.trials[0]),
        "features",
        "race_id horse_id",
    )
    np.testing.assert_allclose(
        [vector.toArray() for vector in vectors], by_hand.x, atol=1e-12
    )


def test_preprocessing_is_fitted_on_training_rows_only(spark):
    train_rows = [
        make_runner(
            horse=str(n),
            age=age,
            sex=sex,
            carried_weight=0.1,
            horse_weight=None,
            surface=None,
        )
        for n, (age, sex) in enumerate(
            [(1.0, "b"), (2.0, "b"), (4.0, "B"), (8.0, "B"), (None, None)]
        )
    ]
    test_row = make_runner(1, horse="9", age=100.0, sex="new", carried_weight=2.1)
    df = make_runners_df(spark, [*train_rows, test_row])
    fold = Fold(0, train_rows[0]["race_date"], test_row["race_date"])

    preparation = Preparation.fit(df, BASE_FEATURES, [fold])

    fitted_stats = {name: row[3:8] for (_, name), row in preparation.learned.items()}
    assert fitted_stats["age"][:3] == pytest.approx((3, 3.6, np.std([1, 2, 4, 8, 3])))
    assert fitted_stats["carried_weight"] == (0.1, 0.1, 1, None, None)
    assert fitted_stats["sex"] == (None, None, None, "B", 2)
    assert fitted_stats["horse_weight"] == fitted_stats["surface"] == (None,) * 5
    prepared_df = preparation.apply(df)
    assert collect_column(prepared_df, "sex_index", "horse_id") == [1, 1, 0, 0, 0, None]
    (prepared_row,) = prepared_df.filter("NOT is_train").collect()
    assert (
        prepared_row.carried_weight,
        prepared_row.horse_weight,
        prepared_row.surface_index,
    ) == (2, None, None)


def test_features_without_training_values_are_excluded(spark):
    is_after_training = col("race_date") > lit("2020-01-10")
    df = make_runners_df(spark, learnable_runners()).withColumns(
        {name: when(is_after_training, col(name)) for name in ("age", "sex")}
    )
    (trial,) = fixed_split_design(df).trials
    assert len(trial.columns) == 14
    assert not {"age", "sex_index"} & set(trial.columns)


@pytest.mark.parametrize(
    "name", ["horse_id", "race_date", "Target", "finish_position", "last_3f", "age"]
)
def test_rejects_leaky_and_duplicate_features(name):
    with pytest.raises(ModelError):
        BASE_FEATURES.extended([name])


@pytest.mark.parametrize(
    ("name", "value", "problem"),
    [
        ("finish_position", 9, "only one class"),
        ("age", math.inf, "not finite"),
        ("age", math.nan, "not finite"),
        ("age", "three", "age has the type string"),
        ("sex", None, "sex is entirely null"),
    ],
)
def test_rejects_invalid_training_input(spark, name, value, problem):
    df = make_runners_df(spark, learnable_runners(40)).withColumn(name, lit(value))
    with pytest.raises(DataError, match=problem):
        check_training_input(df, BASE_FEATURES)
