"""Refit a segmentation on current records while keeping segment IDs stable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.jobs import job
from cohortmill.operators.joins import align_blocks, map_to_segments
from cohortmill.operators.latest import apply_changes
from cohortmill.operators.matching import match_labels
from cohortmill.plans.segments import FittedSegments, fit_on_records
from cohortmill.plans.settings import N_SEGMENTS, SEED, SIGMA_COLUMNS, VALUE
from cohortmill.plans.updates import RECENCY_COLUMNS, donor_changes, master_records
from cohortmill.runtime import run_in_parallel, materialise
from cohortmill.sources.tables import DONOR_ID, read_table, table_path
from cohortmill.sources.workspace import Workspace


def align_refit_labels(
    old_labels_df: DataFrame,
    refit: FittedSegments,
    donors: DataFrame,
    workspace: Workspace,
    n_segments: int = N_SEGMENTS,
) -> DataFrame:
    """Renumber refitted segments to minimise label changes, and return the old and new labels of all `donors`.

    `old_labels_df` is the `labels` table of an earlier fit or refresh and is not modified. Writes the refit's
    `labels`, `scaler`, `centroids`, `merge_tree` and `model` using the aligned IDs. Also writes `transitions`, the
    donor count per old and new segment, where a null segment means the donor was excluded from that fit.
    """

    def prefix_label_columns(labels_df: DataFrame, prefix: str) -> DataFrame:
        return labels_df.selectExpr(
            DONOR_ID, f"centre_id AS {prefix}_centre", f"segment AS {prefix}_segment"
        )

    join_inputs = [
        donors.select(DONOR_ID),
        prefix_label_columns(old_labels_df, "old"),
        prefix_label_columns(refit.labels(), "new"),
    ]
    joined_df = materialise(align_blocks(join_inputs, DONOR_ID, "left"))
    segment_mapping = match_labels(joined_df, "old_segment", "new_segment", n_segments)
    aligned_df = map_to_segments(
        joined_df,
        dict(enumerate(segment_mapping.tolist())),
        "new_segment",
        "new_segment",
    )
    refit = refit.renumbered(segment_mapping)
    transitions_df = aligned_df.groupBy("old_segment", "new_segment").agg(
        F.count("*").alias("n_donors")
    )
    run_in_parallel(
        workspace.spark,
        lambda: workspace.write_files("labels", refit.labels()),
        lambda: workspace.write_reports(
            refit.model_reports() | {"transitions": transitions_df}
        ),
    )
    output_exprs = [
        [
            f"{prefix}_segment IS NOT NULL AS in_{prefix}",
            f"{prefix}_centre",
            f"{prefix}_segment",
        ]
        for prefix in ("old", "new")
    ]
    return aligned_df.selectExpr(
        DONOR_ID,
        *output_exprs[0],
        *output_exprs[1],
        "old_segment != new_segment AS moved",
    )


@job
def refresh_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Refit the value segments on the updated master table and renumber them to minimise label changes.

    Returns each current donor's old and new cluster and segment, with a `moved` flag. The master's original labels
    are cached in `old/labels` and recomputed only when the master changes, not when updates arrive. The refit uses
    its own imputer, outlier thresholds and scaler. Its tables and the segment `transitions` are written to `new/`.
    """
    input_tables = ("donors", "donor_updates")
    donors_df, updates_df = (read_table(spark, data_dir, name) for name in input_tables)
    workspace = Workspace.for_run(
        spark, out_dir, [table_path(data_dir, "donors")], seed
    )
    old_workspace = workspace.within("old")
    refit_workspace = workspace.keyed_by(
        [table_path(data_dir, name) for name in input_tables], seed
    )
    cols = list(dict.fromkeys([*VALUE.profiled, *SIGMA_COLUMNS]))
    current_df = materialise(
        apply_changes(
            master_records(donors_df, cols),
            donor_changes(updates_df, cols),
            DONOR_ID,
            RECENCY_COLUMNS,
        )
    )
    old_labels_df, refit = run_in_parallel(
        spark,
        lambda: old_workspace.stage(
            "labels",
            lambda: fit_on_records(donors_df, VALUE, seed, old_workspace).labels(),
        ),
        lambda: fit_on_records(current_df, VALUE, seed, refit_workspace),
    )
    return align_refit_labels(old_labels_df, refit, current_df, workspace.within("new"))
