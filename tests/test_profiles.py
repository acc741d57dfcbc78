import math

import numpy as np
import pandas as pd
import pytest

from podium.operators import profiles
from podium.queries.features import approx_feature_profile
from podium.schema import BASE_FEATURES
from podium.session import local_table
from tests.helpers import make_runner, make_runners_df


def test_medians_are_exact_across_range_partitions(spark, many_ranges):
    rng = np.random.default_rng(1)
    columns = {
        "even": list(rng.normal(size=500)),
        "odd": [None, *rng.normal(size=499)],
        "halves": [1.0] * 250 + [4.0] * 250,
        "lopsided": [0.0] * 251 + list(rng.random(249)),
    }
    df = local_table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    medians = dict(
        profiles.profile_features(df, list(columns))
        .select("feature", "median_value")
        .collect()
    )
    assert medians == pytest.approx(pd.DataFrame(columns).median().to_dict(), abs=1e-15)


def test_infinities_are_counted_but_excluded_from_other_statistics(spark):
    values = [math.inf, math.inf, -math.inf, None, 0.0, -0.0, -2.0, 8.0]
    df = local_table(
        spark, [(value, None) for value in values], "x double, kind_of string"
    )
    categorical, numeric = sorted(
        profiles.profile_features(df, ["x"], ["kind_of"]).collect()
    )
    assert (numeric.min_value, numeric.max_value) == (-2, 8)
    assert (numeric.mean_value, numeric.median_value) == (1.5, 0)
    assert (numeric.inf_count, numeric.missing_count) == (3, 1)
    assert (numeric.unique_count, numeric.nonpositive_count) == (3, 3)
    assert (
        categorical.kind,
        categorical.missing_count,
        categorical.unique_count,
        categorical.median_value,
    ) == (
        "categorical",
        8,
        0,
        None,
    )


def test_profiles_of_empty_input_list_all_features_and_bands(spark):
    empty_df = make_runners_df(spark, [])
    (age,) = profiles.profile_features(empty_df, ["age"]).collect()
    assert (
        age.missing_count,
        age.zero_count,
        age.missing_rate,
        age.mean_value,
    ) == (0, 0, None, None)
    bands_df = profiles.distance_band_distribution(empty_df)
    missing_counts_df = profiles.count_missing_values(empty_df)
    assert [row[1:] for row in bands_df.collect()] == [(0, None)] * 10
    assert [row[1:] for row in missing_counts_df.collect()] == [
        (0, 0, None, False)
    ] * 17


def test_distances_fall_into_left_closed_bands(spark):
    distances = [-1.0, 999.9, 1000.0, 1199.5, 1200.0, 2599.0, 2600.0, 9000.0, None]
    bands_df = profiles.distance_band_distribution(
        make_runners_df(spark, [make_runner(distance_m=m) for m in distances])
    )
    band_counts = {
        row.distance_band: row.row_count for row in bands_df.collect() if row.rate
    }
    assert band_counts == {
        "under_1000": 2,
        "1000_1199": 2,
        "1200_1399": 1,
        "2400_2599": 1,
        "2600_and_over": 2,
    }


def test_approximate_profile_is_close_to_exact_profile(spark, small_data):
    features_pdf = pd.read_parquet(f"{small_data}/runner_features.parquet")
    profile = approx_feature_profile(spark, small_data).collect()
    assert len(profile) == 19
    for row in profile:
        values = features_pdf[row.column_name].dropna()
        assert row.missing_count == len(features_pdf) - len(values)
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if row.column_name in BASE_FEATURES.numeric:
            assert row[3:6] == pytest.approx(
                (values.min(), values.max(), values.mean())
            )
            assert (
                max(
                    (values < row.approx_median).mean(),
                    (values > row.approx_median).mean(),
                )
                <= 0.501
            )
        else:
            assert row[3:] == (None,) * 4
