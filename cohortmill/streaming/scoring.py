"""Keep segment assignments up to date as donor updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortmill.jobs import job
from cohortmill.operators.clustering.model import Segmentation
from cohortmill.plans.settings import VALUE, VALUE_FEATURES
from cohortmill.plans.supplied import supplied_segmentation
from cohortmill.plans.updates import RECENCY_COLUMNS, latest_changes
from cohortmill.runtime import run_in_parallel
from cohortmill.sources.feed import replay_updates
from cohortmill.sources.tables import DONOR_ID, UPDATE_ID, read_table, table_path
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.running import finish, load_or_fit_model, start_query
from cohortmill.streaming.tables import UpsertTable


def donor_segments(workspace: Workspace) -> UpsertTable:
    return UpsertTable(workspace, "donor_segments", DONOR_ID, RECENCY_COLUMNS)


def start_scoring(
    updates: DataFrame,
    model: Segmentation,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Score each donor's latest update and upsert the segment into `donor_segments`.

    The table resolves each key to its latest update, so duplicates and late arrivals need no streaming state.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(latest_changes(batch_df, model.space.features))
        donor_segments(workspace).upsert(
            scored_df.drop(*model.space.features), batch_id
        )

    return start_query(
        updates.writeStream.foreachBatch(score_batch),
        workspace,
        "donor_segments",
        every,
    )


@job
def stream_segment_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_model: bool = False,
) -> DataFrame:
    """Reassign donors to value segments as their updates arrive, using a fixed model.

    Returns the `donor_segments` table, with the centre and segment for each updated donor's latest update.
    If the master table or the centres change, the run fails unless `keep_model` is set.
    """
    workspace = Workspace(spark, out_dir)
    input_paths = [table_path(data_dir, name) for name in ("donors", "value_starts")]

    def fit_model() -> DataFrame:
        return supplied_segmentation(
            read_table(spark, data_dir, "donors"), data_dir, VALUE
        ).to_table(spark)

    model_df, updates = run_in_parallel(
        spark,
        lambda: load_or_fit_model(
            workspace, "model", input_paths, fit_model, keep_model
        ),
        lambda: replay_updates(
            data_dir, workspace, [DONOR_ID, *RECENCY_COLUMNS, *VALUE_FEATURES]
        ),
    )
    finish(start_scoring(updates, Segmentation.from_table(model_df), workspace))
    return (
        donor_segments(workspace)
        .read()
        .select(DONOR_ID, UPDATE_ID, "centre_id", "segment")
    )
