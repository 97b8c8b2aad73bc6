"""A stream interrupted between writing and committing a batch must restart without data loss or duplicates."""

import os
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cohortmill.jobs import get_job_registry
from cohortmill.sources.tables import read_table
from cohortmill.streaming import moments
from cohortmill.streaming.running import finish
from tests.support import assert_same_rows, run_sql_definition, spy_on_calls

JOBS = get_job_registry()


def delete_last_commits(out_dir: Path) -> None:
    """Delete the latest commit from each query's checkpoint to simulate a crash just after its last write."""
    commit_dirs = list(out_dir.glob("checkpoints/*/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink()


def test_stream_column_moments_reads_master_table_only_in_first_batch(
    spark, small_tables, monkeypatch
):
    fit_calls = spy_on_calls(monkeypatch, moments, "fit_moments")
    finish_calls = spy_on_calls(monkeypatch, moments, "finish")
    assert_same_rows(
        moments.stream_column_moments(spark, small_tables),
        run_sql_definition(small_tables, "stream_column_moments"),
    )
    master_rows_per_batch = [
        progress.sources[0].numInputRows
        for progress in finish_calls[0][0].recentProgress
    ]
    assert master_rows_per_batch == [
        read_table(spark, small_tables, "donors").count(),
        0,
        0,
    ]
    assert len(fit_calls) == 1
