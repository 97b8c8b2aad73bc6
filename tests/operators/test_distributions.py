import numpy as np
import pytest

from cohortmill.operators import distributions
from cohortmill.operators.drift import drift_by
from tests.support import to_pandas_df, collect_sorted_rows

GIFTS = [1.0, 2.0, 4.0, 10.0]


@pytest.fixture
def gifts(table):
    return table(
        [(gift, 7.0, None) for gift in GIFTS],
        "gift double, constant double, empty double",
    )


def test_box_plot_whiskers_never_end_inside_interquartile_range(gifts):
    assert collect_sorted_rows(
        distributions.box_stats(gifts, {"gift": 1, "constant": 1.5, "empty": 1.5})
    ) == [
        ("constant", 4, 7, 7, 7, 7, 7, 0, 0),
        ("gift", 4, 1.75, 3, 5.5, 1, 5.5, 0, 1),
    ]


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(gifts):
    bins = distributions.histogram(gifts, gifts.columns, bins=4)
    assert collect_sorted_rows(bins.drop("density")) == [
        ("constant", 0, 7, 7, 4),
        ("gift", 0, 1, 3.25, 2),
        ("gift", 1, 3.25, 5.5, 1),
        ("gift", 2, 5.5, 7.75, 0),
        ("gift", 3, 7.75, 10, 1),
    ]


def test_density_curve_matches_gaussian_kde(gifts):
    curve = to_pandas_df(
        distributions.density_curve(gifts, gifts.columns, grid=9)
    ).sort_values("point_no")
    bandwidth = np.std(GIFTS, ddof=1) * 4**-0.2
    grid = np.linspace(1 - 3 * bandwidth, 10 + 3 * bandwidth, 9)
    kernels = np.exp(-(((grid[:, None] - GIFTS) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        curve[["grid_x", "density"]], np.column_stack([grid, kernels.mean(axis=1)])
    )


def test_drift_is_scaled_by_baseline_standard_deviation(table):
    baseline = table([(1.0, 5.0), (3.0, 5.0)], "gift double, constant double")
    current = table(
        [(1, 3.0, 6.0), (1, 7.0, 6.0), (2, None, 6.0)],
        "month int, gift double, constant double",
    )
    assert collect_sorted_rows(
        drift_by(current, baseline, "month", ["gift", "constant"])
    ) == [
        (1, "constant", 2, None, None, 0),
        (1, "gift", 2, 3, 2, 0),
        (2, "constant", 1, None, None, 0),
        (2, "gift", 1, None, None, 100),
    ]
