import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.operators.quantiles import approx_quantiles, exact_quantiles, median_by
from tests.support import assert_same_rows, to_spark_df

PROBABILITIES = [0, 0.25, 0.5, 0.9, 1]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=30))
def test_exact_quantiles_match_numpy(table, sample):
    actual = exact_quantiles(
        table([(value,) for value in sample], "x double"), ["x"], PROBABILITIES
    )["x"]
    assert (actual.n, actual.low, actual.high) == (
        len(sample),
        min(sample),
        max(sample),
    )
    assert actual.values == pytest.approx(np.quantile(sample, PROBABILITIES), rel=1e-9)


def test_exact_quantiles_resolve_closely_spaced_values(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "narrow": 1e6 + rng.random(20_001) * 1e-6,
            "tiny": rng.normal(0, 1e-200, 20_001),
            "long_tail": -rng.lognormal(0, 20, 20_001),
        }
    )
    actual = exact_quantiles(to_spark_df(spark, pdf), list(pdf), PROBABILITIES)
    for name, column in pdf.items():
        np.testing.assert_allclose(
            actual[name].values, column.quantile(PROBABILITIES), rtol=1e-15
        )


def test_exact_quantiles_omit_all_null_columns(table):
    assert list(
        exact_quantiles(table([(1, None)], "a int, b int"), ["a", "b"], [0.5])
    ) == ["a"]


def test_approx_quantiles_stay_within_rank_error_bound(spark):
    [median] = approx_quantiles(
        spark.range(0, 100_000, numPartitions=7), ["id"], [0.5], 0.001
    )["id"]
    assert abs(median - 50_000) <= 101


def test_median_by_handles_skewed_group_spanning_partitions(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "list": rng.choice([0] * 20 + list(range(30)), 3000),
            "gift": rng.random(3000).round(3),
        }
    )
    expected = pdf.groupby("list").gift.median().reset_index(name="median")
    assert_same_rows(median_by(to_spark_df(spark, pdf), "list", "gift"), expected)
