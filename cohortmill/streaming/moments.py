"""Incrementally maintain means and standard deviations over the latest record for each donor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortmill.jobs import job
from cohortmill.operators.columns import melt
from cohortmill.operators.latest import apply_changes
from cohortmill.operators.moments import Moments, fit_moments, moment_aggregates
from cohortmill.plans.updates import RECENCY_COLUMNS, donor_changes, master_records
from cohortmill.runtime import cached, collect_small, shuffle_partitions, small_table
from cohortmill.sources.feed import replay_updates
from cohortmill.sources.tables import (
    DONOR_ID,
    MEASURES,
    read_table,
    stream_table,
    table_path,
)
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.records import (
    DONORS_PER_BUCKET,
    ORDER_COLUMNS,
    STATE_SETTINGS,
    stream_replacements,
    with_order_columns,
)
from cohortmill.streaming.running import finish, start_query
from cohortmill.streaming.tables import UpsertTable, read_state_before

# Subtracting values can cause catastrophic cancellation. Recompute all moments when a column's sum of
# squared deviations falls below this fraction of its peak since the last full recomputation.
MIN_REMAINING_SCATTER_RATIO = 0.001
SPARE_BUCKETS_PER_TASK = 16

STATISTICS_SCHEMA = "column_name string, n_values bigint, mean_value double, sd_sample double, sd_population double, peak double"


def start_column_moments(
    updates: DataFrame, data_dir: str, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Update `statistics` after each micro-batch by adding new records and subtracting the ones they replace.

    The first batch loads the `donors` table into keyed state. Later batches only affect the donors they update.
    """
    spark = workspace.spark
    master_df = with_order_columns(
        master_records(read_table(spark, data_dir, "donors"), MEASURES)
    )
    master_stream = with_order_columns(
        master_records(stream_table(spark, data_dir, "donors"), MEASURES)
    )
    # Spare buckets keep every task busy and leave capacity for new donors when the master table is small.
    n_buckets_expr = f"{SPARE_BUCKETS_PER_TASK * shuffle_partitions(spark)} + count(*) div {DONORS_PER_BUCKET} AS n"
    n_buckets_df = workspace.stage(
        "buckets", lambda: master_df.selectExpr(n_buckets_expr)
    )
    replacements_df = stream_replacements(
        master_stream.union(with_order_columns(donor_changes(updates, MEASURES))),
        n_buckets_df.first().n,
    )
    applied_updates = UpsertTable(workspace, "applied_updates", DONOR_ID, ORDER_COLUMNS)

    def update_statistics(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            applied_updates.upsert(
                batch_df.filter("NOT is_old").drop("is_old"), batch_id
            )
            rows = batch_id and _apply_replacements(
                read_state_before(workspace, "statistics", batch_id), batch_df
            )
        if not rows:
            current_df = apply_changes(
                master_df,
                applied_updates.history(batch_id + 1),
                DONOR_ID,
                ORDER_COLUMNS,
            )
            rows = [
                _statistics_row(name, moments, moments.squares)
                for name, moments in fit_moments(current_df, MEASURES).items()
            ]
        workspace.append(
            "statistics",
            small_table(spark, rows, STATISTICS_SCHEMA).coalesce(1),
            batch_id,
        )

    return start_query(
        replacements_df.writeStream.foreachBatch(update_statistics),
        workspace,
        "statistics",
        every,
        STATE_SETTINGS,
    )


@job
def stream_column_moments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the statistics used by scalers and outlier limits in sync with the update feed.

    Returns the count, mean and standard deviations of each measure over the latest record per donor, as last
    written to `statistics`.
    """
    workspace = Workspace.for_run(spark, out_dir, [table_path(data_dir, "donors")])
    updates = replay_updates(
        data_dir, workspace, [DONOR_ID, *RECENCY_COLUMNS, *MEASURES]
    )
    finish(start_column_moments(updates, data_dir, workspace))
    return read_state_before(workspace, "statistics").drop("peak")


def _statistics_row(name: str, moments: Moments, peak: float) -> tuple:
    return name, moments.n, moments.mean, moments.sd_sample, moments.sd_population, peak


def _apply_replacements(
    statistics_df: DataFrame, replacements_df: DataFrame
) -> list[tuple] | None:
    """Return the statistics after applying the replacements, or None if too much precision would be lost."""
    aggregates = (
        melt(replacements_df, MEASURES, ["is_old"])
        .groupBy("is_old", "position")
        .agg(*moment_aggregates())
        .collect()
    )
    added, removed = (
        {
            MEASURES[row.position]: Moments(*row[2:])
            for row in aggregates
            if row.is_old == is_old
        }
        for is_old in (0, 1)
    )
    rows = []
    for name, n, mean, _, sd_population, peak in collect_small(
        statistics_df, len(MEASURES), "statistics"
    ):
        combined = Moments(n, mean, n * (sd_population or 0) ** 2) + added.get(
            name, Moments()
        )
        remaining = combined - removed.get(name, Moments())
        peak = max(peak, combined.squares)
        if remaining.squares < MIN_REMAINING_SCATTER_RATIO * peak:
            return None
        rows.append(_statistics_row(name, remaining, peak))
    return rows
