"""Shared streaming helpers for starting and awaiting queries, persisting models and deduplicating updates."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortmill.sources.tables import UPDATE_ID
from cohortmill.sources.workspace import Workspace

_query_start_lock = Lock()


def start_query(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    every: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that resumes from its own checkpoint in the workspace.

    `settings` apply only to this query: it copies the session config on start, then the original values are restored.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    configured_writer = triggered_writer.option(
        "checkpointLocation", workspace.run_path(f"checkpoints/{name}")
    )
    conf = workspace.spark.conf
    with _query_start_lock:
        original_settings = {key: conf.get(key, None) for key in settings or {}}
        try:
            for key in original_settings:
                conf.set(key, settings[key])
            return configured_writer.start()
        finally:
            for key, value in original_settings.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)


def start_appending(
    df: DataFrame, workspace: Workspace, name: str, every: str | None
) -> StreamingQuery:
    """Append a stream to a table through Spark's file sink, which commits each batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", workspace.run_path(name))
    return start_query(writer, workspace, name, every)


def read_appended(workspace: Workspace, name: str) -> DataFrame:
    """Read the committed rows of a table written by `start_appending`."""
    return workspace.spark.read.parquet(workspace.run_path(name))


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def load_or_fit_model(
    workspace: Workspace,
    name: str,
    input_paths: Sequence[str],
    fit: Callable[[], DataFrame],
    keep_model: bool,
) -> DataFrame:
    """Load a stream's stored model, or fit and store it on the first run.

    The model is never refitted, because the stream's existing output depends on it.
    If its inputs have changed since fitting, the run fails unless `keep_model` is set.
    """
    keyed_workspace = workspace.keyed_by(input_paths)
    if not workspace.has(name):
        return keyed_workspace.write(name, fit())
    if keep_model or keyed_workspace.finished(name):
        return workspace.read(name)
    raise ValueError(
        f"The tables that '{name}' was fitted on have changed. Use a new out_dir to refit, or keep_model to go on."
    )


def deduplicate_updates(updates: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop duplicate deliveries of an update.

    By default every ID stays in state (eight bytes per key), which is correct for
    any arrival order. If files arrive in `received_at` order to within a `horizon`
    such as "2 days", that value is used as a watermark delay to evict older IDs.
    A later redelivery keeps its original arrival time and is dropped as late data.
    """
    # Streaming dropDuplicates shuffles every copy, so deduplicate locally first to avoid skew from repeated resends.
    batch_deduped_df = updates.mapInArrow(_deduplicate_within_batches, updates.schema)
    if horizon is None:
        return batch_deduped_df.dropDuplicates([UPDATE_ID])
    watermarked_df = batch_deduped_df.withColumn(
        "_arrival", F.col("received_at").cast("timestamp")
    ).withWatermark("_arrival", horizon)
    return watermarked_df.dropDuplicates([UPDATE_ID, "_arrival"]).drop("_arrival")


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch[UPDATE_ID].to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(first_indices)
