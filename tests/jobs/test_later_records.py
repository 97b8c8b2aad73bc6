"""Tests for applying a stored study to new data and refreshing segments after updates."""

from pathlib import Path

import pandas as pd
import pytest
from cohortmill.plans import refresh
from tests import brute_force, made_up
from tests.brute_force import nearest_centre_labels, standardise
from tests.support import (
    collect_sorted_rows,
    stored,
    spy_on_calls,
)


def nearest_cluster(
    new_df: pd.DataFrame, train_df: pd.DataFrame, labels: pd.Series
) -> pd.Series:
    means = standardise(train_df).groupby(labels).mean()
    points = standardise(new_df[train_df.columns].dropna(), train_df)
    return pd.Series(means.index[nearest_centre_labels(points, means)], points.index)


def test_refresh_preserves_segment_id_and_old_labels_when_segment_becomes_largest(
    spark, tmp_path, monkeypatch
):
    incomes = [1.0] * 5 + [4.0] * 3 + [7.0] * 2
    donors = [
        made_up.make_valid_record(donor_id=i, income=income)
        for i, income in enumerate(incomes)
    ]
    updates = [
        made_up.make_valid_record(donor_id=i, update_id=i, income=7.0)
        for i in [0, *range(10, 20)] * 2
    ]
    fit_calls = spy_on_calls(monkeypatch, refresh, "fit_on_records")
    refresh.refresh_segments(
        spark, made_up.write_tables(tmp_path, donors=donors), tmp_path / "out"
    )
    result_df = refresh.refresh_segments(
        spark, made_up.write_tables(tmp_path, donor_updates=updates), tmp_path / "out"
    )
    expected_counts = [(None, 2, 10), (0, 0, 4), (0, 2, 1), (1, 1, 3), (2, 2, 2)]
    assert (
        collect_sorted_rows(result_df.groupBy("old_segment", "new_segment").count())
        == expected_counts
    )
    assert (
        len(fit_calls),
        len(list((tmp_path / "out" / "old" / "labels").iterdir())),
    ) == (3, 1)
