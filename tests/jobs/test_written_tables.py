"""Tests for batch job output and for resuming interrupted jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortmill.operators.clustering import passes
from cohortmill.operators.impute import Imputer
from cohortmill.plans import (
    centroids,
    settings,
)
from tests.support import SimulatedCrash, assert_same_rows, values, spy_on_calls


def test_kmeans_restarts_resumes_after_crash_and_skips_completed_restarts(
    spark, small_tables, tmp_path, monkeypatch
):
    pass_calls = spy_on_calls(monkeypatch, passes, "_one_pass", stop_at_call=16)
    with pytest.raises(SimulatedCrash):
        centroids.kmeans_restarts(spark, small_tables, tmp_path)
    resumed_df = centroids.kmeans_restarts(spark, small_tables, tmp_path)
    centres_at_crash, centres_on_resume = (
        {search: step.centres.tolist() for search, step in call[1].items()}
        for call in pass_calls[15:17]
    )
    assert (
        0 < len(centres_at_crash) < settings.SEGMENT_STARTS
        and centres_on_resume == centres_at_crash
    )
    assert_same_rows(resumed_df, centroids.kmeans_restarts(spark, small_tables))
