"""K-means jobs: elbow analysis, random restarts and per-chapter models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmill.functions.missing import text_or_empty
from cohortmill.jobs import job
from cohortmill.operators.clustering import kmeans
from cohortmill.operators.joins import lookup
from cohortmill.plans.segments import standardised_inliers
from cohortmill.plans.settings import (
    N_SEGMENTS,
    SEED,
    SEGMENT_CLUSTERS,
    SEGMENT_STARTS,
    SOCIAL_FEATURES,
    VALUE,
    VALUE_FEATURES,
)
from cohortmill.plans.supplied import fit_feature_space
from cohortmill.runtime import materialise, small_table
from cohortmill.sources.tables import DONOR_ID, read_table, table_path
from cohortmill.sources.workspace import Workspace

ELBOW_SWEEP = range(1, 11)


@job
def kmeans_restarts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit k-means on the social features with random restarts, recording each restart and keeping the best model.

    Returns the best model's 100 centroids with their donor counts and inertia, and writes them to `centroids`.
    `start_inertias` compares all restarts on all donors. Every pass is checkpointed, so rerunning an interrupted
    job with the same `out_dir` skips completed restarts and resumes the rest from their last checkpoint.
    """
    donors_df = read_table(spark, data_dir, "donors")
    workspace = Workspace.for_run(
        spark, out_dir, [table_path(data_dir, "donors")], seed
    )

    def fit_centroids() -> DataFrame:
        points_df = fit_feature_space(donors_df, SOCIAL_FEATURES).complete(donors_df)
        model = kmeans.kmeans_fit_resumable(
            points_df,
            SOCIAL_FEATURES,
            SEGMENT_CLUSTERS,
            SEGMENT_STARTS,
            workspace,
            seed=seed,
        )
        return model.to_table(spark).withColumnRenamed("n_rows", "n_donors").coalesce(1)

    return workspace.stage("centroids", fit_centroids)


@job
def kmeans_elbow(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Fit k-means on the donor value features for k = 1 to 10, to choose k by the elbow method.

    Returns the centroids for each k in standardised units, with their donor counts and the model's total inertia.
    """
    points_df = standardised_inliers(read_table(spark, data_dir, "donors"), VALUE)
    models = kmeans.kmeans_sweep(
        points_df, VALUE_FEATURES, ELBOW_SWEEP, SEGMENT_STARTS, seed=seed
    )
    rows = [
        (k, centre_id, *centroid, size, model.inertia)
        for k, model in models.items()
        for centre_id, (centroid, size) in enumerate(
            zip(model.centres.points.tolist(), model.sizes.tolist())
        )
    ]
    features_ddl = ", ".join(f"{name} double" for name in VALUE_FEATURES)
    return small_table(
        spark,
        rows,
        f"k int, centre_id int, {features_ddl}, n_donors bigint, total_inertia double",
    )


@job
def kmeans_by_chapter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit three donor value segments per regional chapter, using features standardised across all chapters.

    Returns each donor's segment, numbered by descending size within the chapter, and the distance to its centroid.
    Donors without a chapter are treated as a separate group. Writes every chapter's centroids to `centroids`.
    """
    donors_df = read_table(spark, data_dir, "donors").withColumn(
        "chapter", text_or_empty("chapter")
    )
    points_df = standardised_inliers(donors_df, VALUE, "chapter")
    models_df = kmeans.kmeans_by_group(
        points_df, "chapter", VALUE_FEATURES, N_SEGMENTS, SEGMENT_STARTS, seed=seed
    )
    assigned_df = kmeans.kmeans_assign_by_group(
        points_df, models_df, "chapter", VALUE_FEATURES
    )
    members_df = materialise(assigned_df.drop(*VALUE_FEATURES))

    join_keys = ["chapter", "centre_id"]
    size_rank_window = Window.partitionBy("chapter").orderBy(
        F.desc("n_donors"), "first_donor_id"
    )
    segments_df = (
        members_df.groupBy(*join_keys)
        .agg(F.count("*").alias("n_donors"), F.min(DONOR_ID).alias("first_donor_id"))
        .withColumn("segment", F.row_number().over(size_rank_window) - 1)
    )
    means_df = models_df.selectExpr("chapter", "posexplode(means) AS (centre_id, mean)")
    coordinate_exprs = [f"mean[{i}] AS {name}" for i, name in enumerate(VALUE_FEATURES)]
    centroids_df = segments_df.join(means_df, join_keys).selectExpr(
        *join_keys, "segment", "n_donors", *coordinate_exprs
    )
    saved_centroids_df = Workspace(spark, out_dir).write("centroids", centroids_df)
    labels_df = lookup(
        members_df, saved_centroids_df.select(*join_keys, "segment"), join_keys
    )
    return labels_df.select(DONOR_ID, "chapter", "segment", "distance")
