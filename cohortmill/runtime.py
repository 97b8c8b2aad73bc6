"""Runtime helpers for multi-step jobs: checkpointing, caching, concurrency and small tables."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.session import shared_folder

# Fitted models are sent to every task, so stored models with more columns, centres or modes than this are rejected.
MAX_MODEL_ROWS = 10_000


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_for_iterating(df: DataFrame, min_rows_per_core: int) -> DataFrame:
    """Checkpoint `df`, repartitioning it across all cores if it has enough rows but too few partitions."""
    checkpointed = materialise(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * checkpointed.rdd.getNumPartitions() <= n_cores
        and checkpointed.count() > min_rows_per_core * n_cores
    ):
        return materialise(checkpointed.repartition(n_cores))
    return checkpointed


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def freeze_worker_imports() -> None:
    """Exclude loaded modules from a Python worker's post-task GC, which can take longer than a small task."""
    # Functions are pickled by value, so the run-once flag must be stored on a module that the worker itself imports.
    if not hasattr(gc, "imports_are_frozen"):
        gc.imports_are_frozen = True
        gc.freeze()


def reuse_worker_memory() -> None:
    """Make a Python worker retain the memory of temporary arrays, avoiding new page faults for every block."""
    # glibc retains free memory up to twice the largest allocation freed so far, provided that was under 32 MB.
    np.empty(24 << 20, np.uint8)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's Arrow batches so that all but the last have at least `min_rows` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_rows = [], 0
    if n_rows:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits. Large scans are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def collect_small(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it has more than `max_rows` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows
