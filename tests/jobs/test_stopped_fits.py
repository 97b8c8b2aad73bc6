"""Test that jobs interrupted during a k-means fit resume from the pass they had reached."""

from itertools import count

import pytest

from cohortmill.operators.clustering import kmeans, passes
from cohortmill.sources.tables import read_table
from cohortmill.sources.workspace import Workspace
from tests.made_up import make_separated_clusters
from tests.support import to_spark_df, spy_on_calls


@pytest.fixture(autouse=True)
def slow_passes(monkeypatch):
    """Mock the clock so that every pass appears to take as long as it would on a large table."""
    monkeypatch.setattr(kmeans, "monotonic", count(step=kmeans.SAVE_SECONDS).__next__)


def centres_of(call: tuple) -> dict:
    return {search: step.centres.tolist() for search, step in call[1].items()}


def test_fast_passes_share_a_checkpoint_and_new_run_key_starts_from_scratch(
    spark, tmp_path, monkeypatch
):
    df = to_spark_df(spark, make_separated_clusters([300, 200, 100]))
    workspace = Workspace(spark, tmp_path)
    monkeypatch.setattr(kmeans, "SAVE_SECONDS", 4 * kmeans.SAVE_SECONDS)
    pass_calls = spy_on_calls(monkeypatch, passes, "_one_pass")
    save_calls = spy_on_calls(monkeypatch, kmeans, "save_progress")

    def fit(fit_workspace: Workspace) -> tuple[int, float]:
        pass_calls.clear()
        inertia = kmeans.kmeans_fit(
            df, ["x", "y"], k=9, n_init=6, workspace=fit_workspace
        ).inertia
        return len(pass_calls), inertia

    n_passes, inertia = fit(workspace)
    assert len(save_calls) == n_passes // 4 > 1
    assert fit(workspace) == (n_passes % 4, pytest.approx(inertia, rel=1e-12))
    assert fit(Workspace(spark, tmp_path, run_key="other")) == (
        n_passes,
        pytest.approx(inertia, rel=1e-12),
    )


def test_temporary_workspace_does_not_checkpoint_progress(spark):
    assert Workspace(spark).for_progress("screen") is None
