"""Tests for the physical plan properties that determine how well the jobs scale."""

import re

import pytest

from cohortmill.jobs import get_job_registry
from cohortmill.plans.settings import SIGMA_COLUMNS
from tests.support import get_executed_plan, session_settings

JOBS = get_job_registry()


@pytest.mark.parametrize(
    "name", ["clean_donors", "encode_categories", "sigma_outliers", "zscore_measures"]
)
def test_fitted_jobs_use_single_scan_with_whole_stage_codegen(
    spark, small_tables, name
):
    *operators, scan = re.findall(
        r"^(?: *\+- )?(\*\(1\)|[A-Z]\w+)",
        get_executed_plan(JOBS[name](spark, small_tables)),
        re.M,
    )
    assert (set(operators), scan) == ({"*(1)"}, "FileScan")


@pytest.mark.parametrize(
    "name", ["kmeans_assign", "small_cluster_outliers", "with_group_size"]
)
def test_labelling_does_not_shuffle_donors(spark, small_tables, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            r"\bExchange\b", get_executed_plan(JOBS[name](spark, small_tables))
        )


def test_scan_prunes_unused_columns(spark, small_tables):
    scanned_columns = re.search(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(JOBS["sigma_outliers"](spark, small_tables)),
    )[1]
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {"donor_id", *SIGMA_COLUMNS}


@pytest.mark.parametrize(
    "name", ["value_counts", "segment_crosstab", "programme_sizes", "align_blocks"]
)
def test_avoids_single_partition_shuffles_and_cartesian_or_nested_loop_joins(
    spark, small_tables, name
):
    plan = get_executed_plan(JOBS[name](spark, small_tables))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    # Only the partial results of a global aggregate (one row per task) may be shuffled to a single partition.
    assert not re.search(
        r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])", plan
    )
