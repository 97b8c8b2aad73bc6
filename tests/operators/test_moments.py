import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortmill.operators.moments import Moments, column_moments, fit_moments
from cohortmill.operators.scale import Scaler, standard_scale, zscore
from tests.support import collect_sorted_rows, values

samples = st.lists(st.integers(-1000, 1000), max_size=20)


def compute_moments(sample: list[int]) -> Moments:
    return (
        Moments(len(sample), np.mean(sample), np.var(sample) * len(sample))
        if sample
        else Moments()
    )


@pytest.fixture
def measures(table):
    rows = [
        (1.0, 0.1, 5.0, None),
        (2.0, 0.1, None, None),
        (4.0, 0.1, None, None),
        (10.0, None, None, None),
    ]
    return table(rows, "gift double, constant double, single double, empty double")


@given(samples, samples)
def test_moments_support_addition_and_subtraction(first, second):
    combined = compute_moments(first) + compute_moments(second)
    assert vars(combined) == pytest.approx(
        vars(compute_moments(first + second)), abs=1e-6
    )
    assert vars(combined - compute_moments(second)) == pytest.approx(
        vars(compute_moments(first)), abs=1e-6
    )


def test_column_moments_of_varying_constant_single_value_and_all_null_columns(measures):
    assert collect_sorted_rows(column_moments(measures, measures.columns)) == [
        ("constant", 3, 0.1, 0, 0, 0.1, 0.1),
        ("empty", 0, None, None, None, None, None),
        ("gift", 4, 4.25, pytest.approx(4.031129), pytest.approx(3.491060), 1, 10),
        ("single", 1, 5, None, 0, 5, 5),
    ]


def test_variance_is_numerically_stable_with_large_offset(spark):
    df = spark.range(0, 1000, numPartitions=4).selectExpr("1e12 + id % 2 AS x")
    assert fit_moments(df, ["x"])["x"].sd_population == pytest.approx(0.5, rel=1e-3)


def test_standard_scale_uses_population_standard_deviation(measures):
    scaled = values(standard_scale(measures, ["gift"]).transform(measures), "gift")
    assert scaled == pytest.approx([(gift - 4.25) / 3.491060 for gift in (1, 2, 4, 10)])


def test_constant_column_scales_to_zero_but_has_null_zscore(measures):
    assert values(
        standard_scale(measures, ["constant"]).transform(measures), "constant"
    ) == [0, 0, 0, None]
    assert values(zscore(measures, ["constant", "empty"]), "constant") == [None] * 4


def test_scaler_round_trips_through_table_and_rejects_missing_features(spark, measures):
    scaler = standard_scale(measures, measures.columns)
    assert Scaler.from_table(scaler.to_table(spark)) == scaler
    with pytest.raises(ValueError, match="gift"):
        scaler.transform(measures.drop("gift"))
