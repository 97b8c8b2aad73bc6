"""Test helpers for running jobs, comparing results, querying Parquet tables with DuckDB, and injecting faults."""

import inspect
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.definitions import build_definition_sql
from cohortmill.jobs import get_job_registry
from cohortmill.sources.tables import table_path
from cohortmill.sources.workspace import Workspace

TABLES = "donors donor_export donor_updates donor_cells mail_cells value_starts social_starts screen_starts".split()


class JobResult(NamedTuple):
    """The rows a job returned and the workspace it wrote to."""

    rows: pa.Table
    written: Workspace


def run_jobs(
    spark: SparkSession, job_specs: Iterable[tuple[str, str]]
) -> dict[tuple[str, str], Future[JobResult]]:
    """Run the distinct `(job name, data_dir)` pairs concurrently, since query planning dominates on small tables."""
    jobs = get_job_registry()

    def run_job(name: str, data_dir: str) -> JobResult:
        workspace = Workspace(spark)
        kwargs = (
            {"out_dir": workspace.root}
            if "out_dir" in inspect.signature(jobs[name]).parameters
            else {}
        )
        return JobResult(jobs[name](spark, data_dir, **kwargs).toArrow(), workspace)

    with ThreadPoolExecutor(6) as pool:
        return {spec: pool.submit(run_job, *spec) for spec in dict.fromkeys(job_specs)}


def parametrize_jobs(*jobs: str) -> pytest.MarkDecorator:
    """Parametrize a test by job name; the `run` fixture provides each job's result."""
    return pytest.mark.parametrize("job", jobs)


def query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = table_path(data_dir, name)
            conn.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return pa.table(conn.sql(sql))


def run_sql_definition(data_dir: str, name: str) -> pd.DataFrame:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return query(data_dir, build_definition_sql(name)).to_pandas()


def load_cleaned_donors(data_dir: str) -> pd.DataFrame:
    return (
        run_sql_definition(data_dir, "clean_donors").set_index("donor_id").sort_index()
    )


def load_cleaned_updates(data_dir: str) -> pd.DataFrame:
    updates = query(
        data_dir,
        build_definition_sql("cleaned_records") + " WHERE update_id IS NOT NULL",
    )
    return updates.to_pandas().set_index("update_id").sort_index()


def stored(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def count_parquet_rows(directory: Path) -> int:
    """Count the rows in every Parquet part file written under a directory, including subdirectories."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def to_pandas_df(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas() if isinstance(table, pa.Table) else table


def to_spark_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert equal columns and rows, ignoring row order. Floats are compared with a tolerance, other types exactly."""
    actual, expected = to_pandas_df(actual), to_pandas_df(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in actual
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    sort_cols = [name for name in actual if name not in float_cols] + float_cols

    def sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.astype(dict.fromkeys(float_cols, float))
        return pdf.sort_values(
            sort_cols,
            key=lambda column: column.round(6) if column.name in float_cols else column,
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    for name in actual:
        if name in float_cols:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-10, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].tolist() == expected[name].tolist(), name


def values(df: DataFrame, column: str) -> list:
    """Collect one column in input row order. Only use on projections, which preserve that order."""
    return [row[column] for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    pdf = to_pandas_df(df.withColumn("partition", F.spark_partition_id()))
    return pdf.partition.value_counts(normalize=True).max()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    return df.mapInArrow(yield_then_fail, df.schema)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def spy_on_calls(
    monkeypatch,
    target,
    name: str,
    stop_at_call: int | None = None,
    before_call: dict[int, Callable] | None = None,
) -> list[tuple]:
    """Patch a function to record the positional arguments of every call.

    Call number `stop_at_call` raises `SimulatedCrash`, and `before_call` maps call numbers to hooks that run
    before the original function. Call numbers start at 1.
    """
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == stop_at_call:
            raise SimulatedCrash
        if len(calls) in (before_call or {}):
            before_call[len(calls)]()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls
