"""Batch jobs that merge the update feed into the master table and analyse its impact."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.jobs import job
from cohortmill.operators import joins
from cohortmill.operators.columns import select_features
from cohortmill.operators.drift import drift_by
from cohortmill.operators.latest import apply_changes, latest_per_key
from cohortmill.operators.missing import missing_to_null
from cohortmill.plans.settings import SOCIAL_FEATURES, VALUE, VALUE_FEATURES
from cohortmill.plans.supplied import supplied_segmentation
from cohortmill.runtime import run_in_parallel
from cohortmill.sources.arrivals import ingest_new_rows
from cohortmill.sources.tables import (
    DONOR_ID,
    STUDY_COLUMNS,
    UPDATE_ID,
    UPDATE_SCHEMA,
    read_table,
    table_path,
)
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.tables import UpsertTable

# Sort order for a donor's updates, nulls first. Both are null in master records, so any update takes precedence.
RECENCY_COLUMNS = ("changed_at", UPDATE_ID)

NOT_SCORABLE = -1
NOT_IN_MASTER = -2


def donor_changes(updates: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select `(donor_id, *RECENCY_COLUMNS, *cols)` from updates with a donor ID, converting missing values to null."""
    return missing_to_null(
        select_features(updates, [DONOR_ID, *RECENCY_COLUMNS, *cols]).filter(
            "donor_id IS NOT NULL"
        )
    )


def master_records(donors: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Conform the master table to the schema returned by `donor_changes`."""
    df = donors.selectExpr(
        DONOR_ID,
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS update_id",
        *cols,
    )
    return missing_to_null(df)


def latest_changes(updates: DataFrame, cols: Sequence[str]) -> DataFrame:
    return latest_per_key(donor_changes(updates, cols), DONOR_ID, RECENCY_COLUMNS)


def upsert_updates(updates: DataFrame, number: int, workspace: Workspace) -> None:
    """Upsert each donor's latest update in a batch into the master, and quarantine updates with a null donor ID."""
    invalid_updates = updates.filter("donor_id IS NULL").dropDuplicates([UPDATE_ID])
    run_in_parallel(
        workspace.spark,
        lambda: _master_changes(workspace).upsert(
            latest_changes(updates, STUDY_COLUMNS), number
        ),
        lambda: workspace.append_files("quarantine", invalid_updates, number),
    )


def current_master(workspace: Workspace) -> DataFrame:
    """Return the `master` table with all upserts applied. `in_master` is false for inserted donors."""
    changes = _master_changes(workspace).history().withColumn("in_master", F.lit(False))
    master = workspace.read("master").withColumn("in_master", F.lit(True))
    return apply_changes(
        master, changes, DONOR_ID, RECENCY_COLUMNS, in_master=F.max("in_master")
    )


def _master_changes(workspace: Workspace) -> UpsertTable:
    return UpsertTable(workspace, "master", DONOR_ID, RECENCY_COLUMNS)


@job
def merge_donor_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each donor's latest update into the master table.

    Returns every donor's current record and whether it was inserted, updated or untouched. `master` is written
    once and later runs with the same `out_dir` are incremental, so the feed may arrive in parts, out of order or
    with duplicates. Read the result with `current_master`. Updates with a null donor ID are appended to `quarantine`.
    """
    workspace = Workspace.for_run(spark, out_dir, [table_path(data_dir, "donors")])
    feed_path = table_path(data_dir, "donor_updates")
    upsert = partial(upsert_updates, workspace=workspace)
    donors = read_table(spark, data_dir, "donors")
    run_in_parallel(
        spark,
        lambda: workspace.stage(
            "master", lambda: master_records(donors, STUDY_COLUMNS)
        ),
        lambda: ingest_new_rows(
            feed_path, UPDATE_SCHEMA, [UPDATE_ID], workspace, upsert
        ),
    )
    merged = current_master(workspace)
    outcome = "CASE WHEN NOT in_master THEN 'inserted' WHEN update_id IS NULL THEN 'untouched' ELSE 'updated' END"
    return merged.selectExpr(
        DONOR_ID, UPDATE_ID, f"{outcome} AS outcome", *STUDY_COLUMNS
    )


@job
def align_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the master, cells and updates on donor ID, flagging which tables contain each donor.

    Returns the three presence flags, the master's latest gift, the mailing cell, and the ID and gift of the
    latest update.
    """
    donors = missing_to_null(read_table(spark, data_dir, "donors"), ["lastgift"])
    master = donors.selectExpr(DONOR_ID, "true AS in_master", "lastgift")
    cells = read_table(spark, data_dir, "donor_cells").selectExpr(
        DONOR_ID, "true AS in_cells", "cell_id"
    )
    latest = latest_changes(read_table(spark, data_dir, "donor_updates"), ["lastgift"])
    updates = latest.selectExpr(
        DONOR_ID, "true AS in_updates", UPDATE_ID, "lastgift AS new_lastgift"
    )
    presence_flags = [
        f"{name} IS NOT NULL AS {name}"
        for name in ("in_master", "in_cells", "in_updates")
    ]
    joined = joins.align_blocks([master, cells, updates], DONOR_ID, "outer")
    return joined.selectExpr(
        DONOR_ID, *presence_flags, "lastgift", "cell_id", UPDATE_ID, "new_lastgift"
    )


@job
def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between value segments caused by the updates, without refitting the model.

    Segment -1 denotes a record with a missing feature, and -2 a donor who is not in the master table.
    """
    donors = read_table(spark, data_dir, "donors").select(DONOR_ID, *VALUE_FEATURES)
    model = supplied_segmentation(donors, data_dir, VALUE)

    def score_donors(records: DataFrame, output_col: str) -> DataFrame:
        return model.score(records).selectExpr(
            DONOR_ID, f"coalesce(segment, {NOT_SCORABLE}) AS {output_col}"
        )

    latest = latest_changes(
        read_table(spark, data_dir, "donor_updates"), VALUE_FEATURES
    )
    joined = joins.align_blocks(
        [score_donors(donors, "before"), score_donors(latest, "after")],
        DONOR_ID,
        "outer",
    )
    from_segment = F.coalesce("before", F.lit(NOT_IN_MASTER)).alias("from_segment")
    to_segment = F.coalesce("after", "before").alias("to_segment")
    return joined.groupBy(from_segment, to_segment).agg(F.count("*").alias("n_donors"))


@job
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift against the master table, to detect when scalers and segments need refitting.

    Returns one row per month and clustering feature: the mean shift in units of the master's standard deviation,
    the ratio of the standard deviations, and the change in the percentage of missing values.
    """
    features = [*VALUE_FEATURES, *SOCIAL_FEATURES]
    master = missing_to_null(read_table(spark, data_dir, "donors").select(*features))
    updates = read_table(spark, data_dir, "donor_updates").selectExpr(
        UPDATE_ID, "trunc(date(changed_at), 'month') AS month_start", *features
    )
    valid_updates = missing_to_null(
        updates.filter("month_start IS NOT NULL").dropDuplicates([UPDATE_ID])
    )
    return drift_by(valid_updates, master, "month_start", features).withColumnRenamed(
        "n_rows", "n_updates"
    )
