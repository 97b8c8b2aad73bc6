from fractions import Fraction

import pandas as pd
import pytest

from cohortmill.operators import outliers
from cohortmill.operators.clustering.centres import Centres
from tests.made_up import make_separated_clusters
from tests.support import (
    assert_same_rows,
    to_pandas_df,
    collect_sorted_rows,
    to_spark_df,
    values,
)


@pytest.fixture
def spikes(table):
    rows = [(0.0, 0.0, 3.0, 60.0)] * 99 + [(100.0, -100.0, 3.0, 60.0), (None,) * 4]
    return table(rows, "high double, low double, constant double, other double")


def test_sigma_limits_flag_only_upper_tail_outliers(spikes):
    limits = outliers.fit_sigma_limits(spikes, ["high", "low", "constant"])
    assert limits.limits == {
        "high": pytest.approx(51),
        "low": pytest.approx(49),
        "constant": None,
    }
    flagged_df = limits.flag(spikes)
    assert values(flagged_df, "outlier_uni") == [0] * 99 + [1, 0]
    assert values(flagged_df, "breached")[-2:] == ["high", ""]
    assert outliers.filter_inliers(flagged_df, ["outlier_uni"]).count() == 100


def test_value_equal_to_limit_is_not_a_breach(spark, spikes):
    limits = outliers.UpperLimits({"high": 100.0, "low": -1.0, "constant": None})
    assert collect_sorted_rows(limits.breaches(spikes, []).distinct()) == [
        ("low", 0, -1)
    ]
    assert outliers.UpperLimits.from_table(limits.to_table(spark)) == limits


def test_sigma_limits_use_minimum_across_reference_columns(spikes):
    limits = outliers.fit_sigma_limits(
        spikes, ["other", ("other", "low"), ("other", "high")]
    )
    assert limits.limits == {"other": pytest.approx(49)}


def test_filter_inliers_drops_rows_with_null_flags(table):
    flags_df = table([(0, 0), (0, 1), (1, 0), (0, None)], "first int, second int")
    assert collect_sorted_rows(outliers.filter_inliers(flags_df, flags_df.columns)) == [
        (0, 0)
    ]


def test_small_isolated_cluster_is_flagged_as_outliers(spark):
    pdf = pd.concat(
        [
            make_separated_clusters([300, 300, 300, 5]),
            pd.DataFrame({"truth": [-1], "x": [1.0]}),
        ]
    )
    flagged_pdf = to_pandas_df(
        outliers.small_cluster_outliers(
            to_spark_df(spark, pdf), ["x", "y"], k=4, max_size=10, n_init=3
        )
    )
    sizes = pdf.truth.map({0: 300, 1: 300, 2: 300, 3: 5})
    assert_same_rows(
        flagged_pdf.drop(columns="centre_id"),
        pdf.assign(cluster_size=sizes, outlier_multi=5 // sizes),
    )


@pytest.mark.parametrize(
    "max_share, expected", [(1, [1, 0]), (Fraction(200, 401), [1, 0]), (0.49, [0, 0])]
)
def test_small_cluster_size_and_share_thresholds_are_inclusive(
    table, max_share, expected
):
    df = table([(0.0,)] * 200 + [(1.0,)] * 201, "x double")
    flagged_df = outliers.small_cluster_outliers(
        df, ["x"], max_share=max_share, start=Centres.numbered(["x"], [-2, 2])
    )
    assert collect_sorted_rows(
        flagged_df.select("x", "outlier_multi").distinct()
    ) == list(enumerate(expected))
