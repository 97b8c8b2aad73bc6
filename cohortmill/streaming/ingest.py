"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.jobs import job
from cohortmill.operators.columns import select_features
from cohortmill.operators.joins import lookup
from cohortmill.plans.ingest import EXPORT_LAYOUT
from cohortmill.runtime import run_in_parallel, materialise, small_table
from cohortmill.sources import csv
from cohortmill.sources.arrivals import ingest_new_rows
from cohortmill.sources.feed import files_per_batch
from cohortmill.sources.tables import DONOR_ID, LINE_SCHEMA, STUDY_COLUMNS, table_path
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.running import finish, start_query
from cohortmill.streaming.tables import UpsertTable

RECEIPT_SCHEMA = "file_name string, n_accepted bigint, n_rejected bigint, n_donors bigint, sum_lastgift double"


def start_csv_load(
    lines: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends valid lines to `records` and invalid ones to `quarantine`, with their file name."""

    def load_batch(df: DataFrame, batch_id: int) -> None:
        def parse_valid_records() -> DataFrame:
            return select_features(
                csv.accepted_records(df, EXPORT_LAYOUT),
                ["file_name", DONOR_ID, *STUDY_COLUMNS],
            )

        run_in_parallel(
            df.sparkSession,
            lambda: workspace.append("records", parse_valid_records(), batch_id),
            lambda: workspace.append(
                "quarantine", csv.rejected_lines(df, EXPORT_LAYOUT), batch_id
            ),
        )

    return start_query(
        lines.writeStream.foreachBatch(load_batch), workspace, "records", interval
    )


def update_receipts(workspace: Workspace) -> DataFrame:
    """Upsert per-file control totals for the loaded batches into `receipts`, and return that table.

    Only new batches are read, unless a file's parts span multiple runs. In that case its totals,
    including the distinct donor count, are recomputed from the first batch that contained it.
    """
    receipts = UpsertTable(workspace, "receipts", "file_name", ["last_batch"])
    first_id = receipts.last_batch() + 1
    last_id = min(workspace.last_batch("records"), workspace.last_batch("quarantine"))
    if last_id >= first_id:
        df = _loaded_lines(workspace, first_id, last_id)
        if (history := receipts.history()) is not None:
            files = materialise(df.select("file_name").distinct())
            [(min_id,)] = (
                history.join(files, "file_name").agg(F.min("first_batch")).collect()
            )
            if min_id is not None:
                first_id = min_id
                df = lookup(
                    _loaded_lines(workspace, min_id, last_id),
                    files,
                    ["file_name"],
                    "inner",
                )
        totals = df.groupBy("file_name").agg(
            F.count(DONOR_ID).alias("n_accepted"),
            F.expr("count_if(donor_id IS NULL) AS n_rejected"),
            F.count_distinct(DONOR_ID).alias("n_donors"),
            F.expr("coalesce(sum(lastgift), 0) AS sum_lastgift"),
        )
        receipts.upsert(
            totals.withColumns(
                {"first_batch": F.lit(first_id), "last_batch": F.lit(last_id)}
            ),
            last_id,
        )
    if (receipts_df := receipts.read()) is None:
        return small_table(workspace.spark, [], RECEIPT_SCHEMA)
    return receipts_df.drop("first_batch", "last_batch")


@job
def stream_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each exported file once as it arrives, and report control totals for reconciliation with the source.

    Returns per-file counts of accepted lines, rejected lines and donors, plus the sum of latest gifts. Appends to
    `records` and `quarantine`. Later runs with the same `out_dir` stage and load only newly arrived lines.
    """
    workspace = Workspace(spark, out_dir)

    def stage_csv(lines: DataFrame, batch_id: int) -> None:
        workspace.append_files(
            "csv_files", csv.in_parts(lines), batch_id, "text", [csv.PARTS_FOLDER]
        )

    ingest_new_rows(
        table_path(data_dir, "donor_export"),
        LINE_SCHEMA,
        ["line_id", "file_name"],
        workspace,
        stage_csv,
    )
    pattern = workspace.batch_pattern("csv_files")
    n_files = len(csv.read_lines(spark, pattern).inputFiles())
    finish(
        start_csv_load(
            csv.stream_lines(spark, pattern, files_per_batch(n_files)), workspace
        )
    )
    return update_receipts(workspace)


def _loaded_lines(workspace: Workspace, first_id: int, last_id: int) -> DataFrame:
    """Return one row per accepted or rejected line in the inclusive batch range. Rejected lines have no donor ID."""
    batch_ids = range(first_id, last_id + 1)
    accepted = workspace.read_batches("records", batch_ids).select(
        "file_name", DONOR_ID, "lastgift"
    )
    rejected = workspace.read_batches("quarantine", batch_ids).select("file_name")
    return accepted.unionByName(rejected, allowMissingColumns=True)
