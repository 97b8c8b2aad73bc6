"""Incremental monthly refresh of cluster centres from the update feed."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmill.jobs import job
from cohortmill.operators.clustering.centres import Centres, kmeans_assign
from cohortmill.operators.clustering.model import FeatureSpace
from cohortmill.plans.settings import SOCIAL, SOCIAL_FEATURES
from cohortmill.plans.supplied import prepare_space_and_centres
from cohortmill.runtime import cached, collect_small, run_in_parallel, small_table
from cohortmill.sources.feed import MAX_MONTHS, replay_updates_by_month
from cohortmill.sources.tables import UPDATE_ID, read_table, table_path
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.running import finish, deduplicate_updates, start_query
from cohortmill.streaming.tables import read_state_before


class MonthlyCentres:
    """Initial centres plus the monthly count and coordinate sums of the updates assigned to each.

    Each centre is the running mean of its initial position, weighted as one observation, and its assigned updates.
    """

    def __init__(self, start: Centres, state_df: DataFrame | None = None):
        self.start = start
        self.totals: dict[date, np.ndarray] = {}
        if state_df is not None:
            for row in collect_small(
                state_df, MAX_MONTHS * len(start), "monthly centres"
            ):
                self.add(row.month_start, row.centre_id, row.month_totals)

    def add(self, month: date, centre_id: int, count_and_sums: list[float]) -> None:
        totals = self.totals.setdefault(
            month, np.zeros((len(self.start), 1 + len(self.start.features)))
        )
        totals[self.start.ids.searchsorted(centre_id)] += count_and_sums

    def before(self, month: date) -> Centres:
        return self._after(
            [prior_month for prior_month in self.totals if prior_month < month]
        )[0]

    def latest(self, spark: SparkSession) -> DataFrame:
        centres, counts = self._after(list(self.totals))
        return centres.to_table(spark, n_updates=counts)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres after each month, with the totals that a later batch needs to restore state."""
        rows, months = [], sorted(self.totals)
        for n_months, month in enumerate(months, 1):
            centres, counts = self._after(months[:n_months])
            columns = (centres.ids, centres.points, counts, self.totals[month])
            rows += [
                (month, i, *point, n, totals)
                for i, point, n, totals in zip(*(c.tolist() for c in columns))
            ]
        feature_ddl = ", ".join(f"{name} double" for name in self.start.features)
        schema = f"month_start date, centre_id bigint, {feature_ddl}, n_updates bigint, month_totals array<double>"
        return small_table(spark, rows, schema)

    def _after(self, months: list[date]) -> tuple[Centres, np.ndarray]:
        initial_totals = np.column_stack([np.ones(len(self.start)), self.start.points])
        totals = sum((self.totals[month] for month in sorted(months)), initial_totals)
        return (
            self.start.moved_to(totals[:, 1:] / totals[:, :1]),
            totals[:, 0].astype(np.int64) - 1,
        )


def start_centre_refresh(
    updates: DataFrame,
    feature_space: FeatureSpace,
    start: Centres,
    workspace: Workspace,
    interval: str | None = None,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Start a query that writes `monthly_centres` after each micro-batch. Updates must arrive in month order.

    Each update is assigned to the nearest centre as of the start of its month and is
    never reassigned, so the result does not depend on micro-batch boundaries.
    """
    points = feature_space.complete(deduplicate_updates(updates, watermark_delay))
    monthly_points = points.select(
        F.expr("trunc(date(received_at), 'month') AS month_start"), *start.features
    )

    def refresh_centres(batch_df: DataFrame, batch_id: int) -> None:
        centres = MonthlyCentres(
            start, read_state_before(workspace, "monthly_centres", batch_id)
        )
        with cached(batch_df):
            for (month,) in sorted(
                collect_small(
                    batch_df.select("month_start").distinct(), MAX_MONTHS, "months"
                )
            ):
                assigned = kmeans_assign(
                    batch_df.filter(F.col("month_start") == month),
                    centres.before(month),
                )
                totals = assigned.groupBy("centre_id").agg(
                    F.count("*"), *map(F.sum, start.features)
                )
                for centre_id, *count_and_sums in (
                    totals.collect() if len(start) else ()
                ):
                    centres.add(month, centre_id, count_and_sums)
        workspace.append(
            "monthly_centres", centres.to_table(workspace.spark).coalesce(1), batch_id
        )

    return start_query(
        monthly_points.writeStream.foreachBatch(refresh_centres),
        workspace,
        "monthly_centres",
        interval,
    )


@job
def stream_centre_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the social centres from the feed, month by month, without refitting on the master table.

    Returns the centres after the last month, and writes each month's snapshot to `monthly_centres`.
    """
    workspace = Workspace.for_run(
        spark,
        out_dir,
        [table_path(data_dir, name) for name in ("donors", "social_starts")],
    )
    (feature_space, initial_centres), updates = run_in_parallel(
        spark,
        lambda: prepare_space_and_centres(
            read_table(spark, data_dir, "donors"), data_dir, SOCIAL
        ),
        lambda: replay_updates_by_month(
            data_dir, workspace, [UPDATE_ID, *SOCIAL_FEATURES]
        ),
    )
    finish(start_centre_refresh(updates, feature_space, initial_centres, workspace))
    return MonthlyCentres(
        initial_centres, read_state_before(workspace, "monthly_centres")
    ).latest(spark)
