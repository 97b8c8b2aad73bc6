from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cohortmill.operators import validation
from tests.brute_force import squared_distances
from tests.support import assert_same_rows, collect_sorted_rows, to_spark_df


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(6)
    labels_a = np.append(rng.integers(0, 3, 59), 3)
    labels_b = np.where(rng.random(60) < 0.7, labels_a % 2, 2)
    return pd.DataFrame(
        {
            "a": labels_a,
            "b": labels_b,
            "x": labels_a + rng.normal(size=60),
            "y": rng.normal(size=60),
        }
    )


@pytest.mark.parametrize("groups_per_pass", [validation.MAX_MODEL_ROWS, 3])
def test_silhouette_matches_pairwise_definition(
    spark, rows, monkeypatch, groups_per_pass
):
    monkeypatch.setattr(validation, "MAX_MODEL_ROWS", groups_per_pass)
    distances = pd.DataFrame(
        squared_distances(rows[["x", "y"]], rows[["x", "y"]])
    ).mask(np.eye(60, dtype=bool))
    scores = []
    for i, label in rows.a.items():
        mean_distances = distances[i].groupby(rows.a).mean()
        a = mean_distances[label]
        b = mean_distances.drop(label).min()
        scores.append(0 if np.isnan(a) else (b - a) / max(a, b))
    scores_by_group = pd.Series(scores).groupby(rows.a)
    expected = scores_by_group.agg(
        n_rows="size", silhouette="mean", n_misplaced=lambda s: (s < 0).sum()
    )
    assert_same_rows(
        validation.silhouette(to_spark_df(spark, rows), "a", ["x", "y"]),
        expected.reset_index(),
    )


def test_adjusted_rand_index_matches_pairwise_definition(spark, rows):
    same_a, same_b = (
        np.array([i == j for i, j in combinations(rows[name], 2)]) for name in "ab"
    )
    expected_index = same_a.sum() * same_b.mean()
    ari = ((same_a & same_b).sum() - expected_index) / (
        (same_a.sum() + same_b.sum()) / 2 - expected_index
    )
    purity = pd.crosstab(rows.a, rows.b).max().sum() / 60
    actual = collect_sorted_rows(
        validation.agreement(to_spark_df(spark, rows), "a", "b")
    )
    assert actual == [(60, 4, 3, pytest.approx(ari), pytest.approx(purity))]


def test_adjusted_rand_index_is_undefined_for_single_cluster(table):
    assert collect_sorted_rows(
        validation.agreement(table([(1, 1), (1, 1)], "a int, b int"), "a", "b")
    ) == [(2, 1, 1, None, 1)]


def test_explained_variance_skips_nulls_and_is_undefined_for_constant_column(table):
    labelled_rows = [
        (0, 5, 0.0, 0.1),
        (0, 6, 2.0, 0.1),
        (1, 5, 4.0, 0.1),
        (1, 6, 6.0, 0.1),
        (1, 6, None, 0.1),
    ]
    df = table(
        [*labelled_rows, (None, None, 99.0, 1.0)],
        "a int, b int, gift double, constant double",
    )
    actual = validation.explained_variance(df, ["a", "b"], ["gift", "constant"])
    assert collect_sorted_rows(actual.where("feature = 'gift'")) == [
        ("a", "gift", 4, 0.8, 0, 1),
        ("b", "gift", 4, 0.2, 5, 6),
    ]
    assert (
        collect_sorted_rows(actual.where("feature = 'constant'").drop("labelling"))
        == [("constant", 5, None, None, None)] * 2
    )


def test_crosstab_lift(spark, rows):
    counts = pd.crosstab(rows.a, rows.b)
    lifts = counts * 60 / np.outer(counts.sum(axis=1), counts.sum())
    expected = (
        pd.DataFrame({"n_rows": counts.stack(), "lift": lifts.stack()})
        .query("n_rows > 0")
        .reset_index()
    )
    assert_same_rows(validation.crosstab(to_spark_df(spark, rows), "a", "b"), expected)


def test_cohesion_ignores_relabelling_and_detects_cluster_split(table):
    df = table(
        [(0, 9, 0), (0, 9, 0), (0, 9, 1), (1, 8, 1)],
        "base int, renumbered int, split int",
    )
    assert collect_sorted_rows(
        validation.cohesion(df, "base", ["renumbered", "split"])
    ) == [
        (0, 0, 3, 1, 9, 1),
        (0, 1, 3, pytest.approx(1 / 3), 0, pytest.approx(2 / 3)),
        (1, 0, 1, 1, 8, 1),
        (1, 1, 1, 1, 1, 0.5),
    ]
