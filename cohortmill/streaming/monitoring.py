"""Monitor the update feed for outliers and missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.jobs import job
from cohortmill.operators.missing import is_sparse, missing_to_null, null_profile_by
from cohortmill.operators.outliers import UpperLimits, fit_sigma_limits
from cohortmill.plans.cleaning import clean
from cohortmill.plans.settings import N_SIGMA, SIGMA_COLUMNS
from cohortmill.runtime import run_in_parallel
from cohortmill.sources.feed import replay_updates
from cohortmill.sources.tables import DONOR_ID, UPDATE_ID, read_table, table_path
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.running import (
    finish,
    load_or_fit_model,
    deduplicate_updates,
    read_appended,
    start_appending,
    start_query,
)

# Columns where missing values would bias imputation or prevent segment assignment.
MONITORED_COLUMNS = tuple(
    "income timelag dob homeownr gender domain_code minramnt lastgift cardprom numprm12 afc4 afc5 fedgov vc1".split()
)


def start_sigma_alerts(
    updates: DataFrame,
    limits: UpperLimits,
    workspace: Workspace,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Append a row to `alerts` for every value above its limit."""
    # Filter before deduplicating so that only the IDs of outlier updates are kept in state.
    outliers_df = missing_to_null(updates, list(limits.limits)).filter(
        limits.any_breached()
    )
    breaches_df = limits.breaches(
        deduplicate_updates(outliers_df, horizon), [UPDATE_ID, DONOR_ID]
    )
    alerts_df = breaches_df.select(
        UPDATE_ID, "column_name", DONOR_ID, "observed", "upper_limit"
    )
    return start_appending(alerts_df, workspace, "alerts", every)


def start_missing_by_day(
    updates: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Maintain `missing_by_day`. Daily counts are never finalised, so a late update still counts towards its day."""
    dated_df = deduplicate_updates(updates, horizon).withColumn(
        "change_day", F.expr("date(coalesce(changed_at, received_at))")
    )
    daily_df = null_profile_by(
        dated_df, "change_day", MONITORED_COLUMNS
    ).withColumnRenamed("n_rows", "n_updates")
    flagged_df = daily_df.withColumn(
        "is_sparse", is_sparse(F.col("n_missing"), F.col("n_updates"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        workspace.write_files("missing_by_day", batch_df)

    # Table size depends on the number of days rather than updates, so each batch can rewrite it in full.
    writer = flagged_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start_query(writer, workspace, "missing_by_day", every)


@job
def stream_sigma_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_model: bool = False,
    horizon: str | None = None,
) -> DataFrame:
    """Alert on incoming values that exceed the five-sigma limits fitted on the master table.

    Returns the `alerts` table, with one row per distinct update and breached column. The stored `upper_limits` are
    never refitted: if the master table changes, the run fails unless `keep_model` is set. See
    `deduplicate_updates` for `horizon`.
    """
    workspace = Workspace(spark, out_dir)

    def fit_limits() -> DataFrame:
        cleaned_df = clean(read_table(spark, data_dir, "donors"), SIGMA_COLUMNS)
        return (
            fit_sigma_limits(cleaned_df, SIGMA_COLUMNS, N_SIGMA)
            .to_table(spark)
            .coalesce(1)
        )

    limits_df, updates = run_in_parallel(
        spark,
        lambda: load_or_fit_model(
            workspace,
            "upper_limits",
            [table_path(data_dir, "donors")],
            fit_limits,
            keep_model,
        ),
        lambda: replay_updates(
            data_dir, workspace, [UPDATE_ID, DONOR_ID, "received_at", *SIGMA_COLUMNS]
        ),
    )
    finish(
        start_sigma_alerts(
            updates, UpperLimits.from_table(limits_df), workspace, horizon=horizon
        )
    )
    return read_appended(workspace, "alerts")


@job
def stream_missing_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Count missing values in the feed per day, to detect when a source stops sending a column.

    Returns the `missing_by_day` table, with one row per day and monitored column, flagged as sparse when at least
    40% of values are missing. See `deduplicate_updates` for `horizon`.
    """
    workspace = Workspace(spark, out_dir)
    updates = replay_updates(
        data_dir,
        workspace,
        [UPDATE_ID, "changed_at", "received_at", *MONITORED_COLUMNS],
    )
    finish(start_missing_by_day(updates, workspace, horizon=horizon))
    return workspace.read("missing_by_day")
