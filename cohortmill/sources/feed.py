"""Streaming sources for the update feed, read from a landing directory or replayed from a stored table."""

import math
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.runtime import collect_small
from cohortmill.sources.arrivals import ingest_new_rows
from cohortmill.sources.files import landing_reader
from cohortmill.sources.tables import UPDATE_ID, UPDATE_SCHEMA, table_path
from cohortmill.sources.workspace import Workspace

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 1000
MAX_MONTHS = 1200


def stream_updates(
    spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream updates from a directory of Parquet files, oldest file first."""
    return (
        landing_reader(spark, max_files_per_trigger)
        .schema(UPDATE_SCHEMA)
        .parquet(str(path))
    )


def files_per_batch(n_files: int) -> int:
    """Return the files per micro-batch for a backlog, limiting both batch size and the work lost on interruption."""
    return min(max(math.ceil(n_files / REPLAY_BATCHES), 1), MAX_FILES_PER_BATCH)


def replay_updates(
    data_dir: str, workspace: Workspace, cols: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream `cols` from the stored `donor_updates` table, in no particular order.

    A directory is streamed in place, and later runs pick up newly added files. A single
    file cannot span micro-batches, so its new rows are first staged as multiple files.
    """
    spark = workspace.spark
    path = table_path(data_dir, "donor_updates")
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(path).select(*cols)
    files = updates.inputFiles()
    if not files:
        raise FileNotFoundError(f"No updates have landed in {path} yet.")
    if [basename(file) for file in files] != [basename(path)]:
        return stream_updates(spark, path, files_per_batch(len(files))).select(*cols)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.select(*cols)
        needs_repartition = df.rdd.getNumPartitions() < REPLAY_BATCHES
        workspace.append_files(
            "feed",
            df.repartition(REPLAY_BATCHES) if needs_repartition else df,
            batch_id,
        )

    ingest_new_rows(path, UPDATE_SCHEMA, [UPDATE_ID], workspace, stage_batch)
    return _stream_staged_files(workspace).select(*cols)


def replay_updates_by_month(
    data_dir: str, workspace: Workspace, cols: Sequence[str]
) -> DataFrame:
    """Stream `received_at` and `cols` from the stored table in month order.

    Rows added since the last run are partitioned by month in a single scan. The file source
    orders files by modification time, so the months are then staged sequentially.
    """

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.selectExpr(
            "received_at",
            *cols,
            "12 * year(received_at) + month(received_at) AS month_no",
        )
        partitioned = workspace.write("feed_by_month", df, ["month_no"])
        months = sorted(
            collect_small(
                partitioned.select("month_no").distinct(), MAX_MONTHS, "months"
            )
        )
        for index, (month_no,) in enumerate(months or [(0,)]):
            month_df = partitioned.filter(F.col("month_no") == month_no).drop(
                "month_no"
            )
            workspace.append_files("feed", month_df, batch_id * MAX_MONTHS + index)

    ingest_new_rows(
        table_path(data_dir, "donor_updates"),
        UPDATE_SCHEMA,
        [UPDATE_ID],
        workspace,
        stage_batch,
    )
    return _stream_staged_files(workspace).select("received_at", *cols)


def _stream_staged_files(workspace: Workspace) -> DataFrame:
    spark = workspace.spark
    pattern = workspace.batch_pattern("feed")
    n_files = len(spark.read.schema(UPDATE_SCHEMA).parquet(pattern).inputFiles())
    return stream_updates(spark, pattern, files_per_batch(n_files))
