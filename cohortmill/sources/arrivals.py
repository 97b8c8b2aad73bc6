"""Incremental ingestion of new rows from a growing Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.runtime import materialise
from cohortmill.sources.files import list_data_files
from cohortmill.sources.workspace import Workspace


def ingest_new_rows(
    path: str,
    schema: str,
    keys: Sequence[str],
    workspace: Workspace,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call `process_batch(df, batch_id)` with the rows not yet ingested, unless no file has changed.

    Only new or modified files are read, and rows whose `keys` were already ingested are dropped.
    The first key should be a sequential ID. A batch is committed after it is processed, so an
    interrupted batch is retried with the same ID and `process_batch` must overwrite its earlier output.
    """
    reader = workspace.spark.read.schema(schema)
    if not workspace.is_resumable:
        process_batch(reader.parquet(path), 0)
        return
    batch_id = workspace.last_batch("arrivals/files") + 1
    files = list_data_files(workspace.spark, [path])
    if batch_id:
        files = files.join(
            workspace.read_batches("arrivals/files"), files.columns, "left_anti"
        )
    # Snapshot the listing so that a file modified during this run is recorded with its earlier metadata.
    files = materialise(files)
    paths = [row.path for row in files.select("path").collect()]
    if batch_id and not paths:
        return
    df = reader.parquet(*paths)
    if batch_id:
        min_id, max_id = df.agg(F.min(keys[0]), F.max(keys[0])).first()
        seen = workspace.read_batches("arrivals/keys", range(batch_id)).filter(
            F.col(keys[0]).between(min_id, max_id)
        )
        df = materialise(df.join(seen, list(keys), "left_anti"))
    process_batch(df, batch_id)
    workspace.append("arrivals/keys", df.select(*keys), batch_id)
    workspace.append("arrivals/files", files, batch_id)
