"""Clustering from analyst-supplied centres. All jobs are deterministic, so results are reproducible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.jobs import job
from cohortmill.operators.clustering import centres as nearest
from cohortmill.operators.clustering import segments
from cohortmill.operators.clustering.centres import Centres
from cohortmill.operators.clustering.kmeans import kmeans_refine
from cohortmill.operators.clustering.model import FeatureSpace, Segmentation
from cohortmill.operators.joins import align_blocks
from cohortmill.operators.missing import drop_null_rows
from cohortmill.operators.profiles import typical_members
from cohortmill.operators.quantiles import median_by
from cohortmill.operators.scale import standard_scale
from cohortmill.operators.validation import crosstab, explained_variance
from cohortmill.plans.cleaning import fit_donor_imputer, parse
from cohortmill.plans.screening import clean_inliers
from cohortmill.plans.settings import (
    N_SEGMENTS,
    NUMERIC_MEASURES,
    SOCIAL,
    SOCIAL_FEATURES,
    VALUE,
    VALUE_FEATURES,
    Perspective,
)
from cohortmill.runtime import run_in_parallel, materialise
from cohortmill.sources.tables import DONOR_ID, read_table, table_path
from cohortmill.sources.workspace import Workspace

COMPARED_CUTS = range(2, 11)
TYPICAL_DONORS_PER_SEGMENT = 20


def fit_feature_space(donors_df: DataFrame, features: Sequence[str]) -> FeatureSpace:
    """Fit an imputer on all donors, then a scaler on the rows with no remaining nulls. Outliers are not removed."""
    parsed_df = parse(donors_df, features)
    imputer = fit_donor_imputer(parsed_df)
    return FeatureSpace(
        imputer, standard_scale(drop_null_rows(imputer.transform(parsed_df)), features)
    )


def load_supplied_centres(
    spark: SparkSession, data_dir: str, perspective: Perspective
) -> Centres:
    return Centres.from_table(
        read_table(spark, data_dir, f"{perspective.name}_starts"), perspective.clustered
    )


def prepare_space_and_centres(
    donors_df: DataFrame, data_dir: str, perspective: Perspective
) -> tuple[FeatureSpace, Centres]:
    """Fit a perspective's feature space and load its supplied centres, which are already in standardised units."""
    spark = donors_df.sparkSession
    feature_space, centres = run_in_parallel(
        spark,
        lambda: fit_feature_space(donors_df, perspective.clustered),
        lambda: load_supplied_centres(spark, data_dir, perspective),
    )
    return feature_space, centres


def supplied_segmentation(
    donors_df: DataFrame, data_dir: str, perspective: Perspective
) -> Segmentation:
    """Build a segmentation by merging the supplied centres without refitting them."""
    feature_space, centres = prepare_space_and_centres(donors_df, data_dir, perspective)
    return Segmentation(feature_space, segments.merge_centres(centres, N_SEGMENTS))


@job
def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor's nearest supplied value centre, the distance to it and the second-nearest centre.

    The centres are not updated. All three outputs are null for donors with a missing feature.
    """
    donors_df = read_table(spark, data_dir, "donors").select(DONOR_ID, *VALUE_FEATURES)
    feature_space, centres = prepare_space_and_centres(donors_df, data_dir, VALUE)
    return nearest.kmeans_assign(
        feature_space.transform(donors_df), centres, details=True
    ).drop(*VALUE_FEATURES)


@job
def kmeans_from_starts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run k-means to convergence from the supplied value centres. Interrupted runs resume from the last checkpoint.

    Writes and returns the `centroids` table, with each final centre, its donor count and inertia, and the number
    of iterations.
    """
    donors_df = read_table(spark, data_dir, "donors").select(*VALUE_FEATURES)
    workspace = Workspace.for_run(
        spark,
        out_dir,
        [table_path(data_dir, name) for name in ("donors", "value_starts")],
    )
    feature_space, initial_centres = prepare_space_and_centres(
        donors_df, data_dir, VALUE
    )
    model = kmeans_refine(
        feature_space.complete(donors_df), initial_centres, workspace=workspace
    )
    centroids_df = model.to_table(spark).withColumnRenamed("n_rows", "n_donors")
    return workspace.write(
        "centroids",
        centroids_df.withColumn("n_rounds", F.lit(model.n_iterations)).coalesce(1),
    )


@job
def two_stage_from_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the social segments from the supplied centres so that labels are identical across runs.

    Returns the cluster and segment of each donor who is not a five-sigma outlier and has all four features.
    """
    inliers_df, _ = clean_inliers(
        read_table(spark, data_dir, "donors"), [DONOR_ID, *SOCIAL_FEATURES]
    )
    complete_df = drop_null_rows(inliers_df)
    scaled_df = standard_scale(complete_df, SOCIAL_FEATURES).transform(complete_df)
    model = kmeans_refine(scaled_df, load_supplied_centres(spark, data_dir, SOCIAL))
    return (
        segments.merge_centres(model.centres, N_SEGMENTS, model.sizes)
        .label(scaled_df)
        .drop(*SOCIAL_FEATURES)
    )


@job
def segment_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dendrogram of the supplied value centres as a table, with the donor count of each branch.

    Returns one row per merge. A jump in `height` between consecutive merges suggests a number of segments.
    """
    donors_df = read_table(spark, data_dir, "donors").select(*VALUE_FEATURES)
    feature_space, centres = prepare_space_and_centres(donors_df, data_dir, VALUE)
    return segments.segment_hierarchy(
        feature_space.complete(donors_df), centres
    ).withColumnRenamed("n_rows", "n_donors")


@job
def ward_cut_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dendrogram cuts of two to ten social segments to help choose the number of segments.

    Returns one row per cut and segment with the segment's size and within-segment scatter, and the cut's
    explained variance ratio.
    """
    donors_df = read_table(spark, data_dir, "donors").select(*SOCIAL_FEATURES)
    feature_space, centres = prepare_space_and_centres(donors_df, data_dir, SOCIAL)
    return segments.compare_cuts(
        feature_space.complete(donors_df), centres, COMPARED_CUTS
    ).withColumnRenamed("n_rows", "n_donors")


@job
def segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate value and social segments, with the donor count and mean latest gift of each pair.

    A `lift` above 1 means that the two segments share more donors than expected by chance.
    """
    features = [*VALUE_FEATURES, *SOCIAL_FEATURES]
    donors_df = read_table(spark, data_dir, "donors").select(
        *features, F.col("lastgift").alias("gift")
    )
    feature_space, *supplied_centres = run_in_parallel(
        spark,
        lambda: fit_feature_space(donors_df, features),
        lambda: load_supplied_centres(spark, data_dir, VALUE),
        lambda: load_supplied_centres(spark, data_dir, SOCIAL),
    )
    labelled_df = feature_space.complete(donors_df)
    segment_cols = ["value_segment", "social_segment"]
    for name, centres in zip(segment_cols, supplied_centres):
        labelled_df = (
            segments.merge_centres(centres, N_SEGMENTS)
            .label(labelled_df)
            .withColumnRenamed("segment", name)
        )
    return crosstab(
        labelled_df, *segment_cols, F.avg("gift").alias("mean_lastgift")
    ).withColumnRenamed("n_rows", "n_donors")


@job
def typical_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the donors closest to each value segment's centroid as representative examples for staff.

    Returns 20 donors per segment, nearest first, with their distance in standardised units.
    """
    donors_df = read_table(spark, data_dir, "donors").select(DONOR_ID, *VALUE_FEATURES)
    model = supplied_segmentation(donors_df, data_dir, VALUE)
    labelled_df = materialise(
        model.segments.label(model.space.complete(donors_df)).drop("centre_id")
    )
    return typical_members(
        labelled_df, "segment", VALUE_FEATURES, DONOR_ID, TYPICAL_DONORS_PER_SEGMENT
    )


@job
def segment_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise gift amounts per value segment to guide mailing budget allocation.

    Returns one row per segment with its share of donors and of the latest-gift total, the mean and exact median
    latest gift, and the mean number of mailings per donor in the last year.
    """
    donors_df = parse(read_table(spark, data_dir, "donors"), VALUE_FEATURES)
    labelled_df = supplied_segmentation(donors_df, data_dir, VALUE).label(donors_df)
    members_df = materialise(
        labelled_df.select("segment", "lastgift", "numprm12")
    ).filter("segment IS NOT NULL")
    totals_df = members_df.groupBy("segment").agg(
        F.count("*").alias("n_donors"),
        F.sum("lastgift").alias("total_lastgift"),
        F.avg("lastgift").alias("mean_lastgift"),
        F.avg("numprm12").alias("mean_mailings"),
    )
    medians_df = median_by(members_df, "segment", "lastgift").withColumnRenamed(
        "median", "median_lastgift"
    )
    summary_df = materialise(align_blocks([totals_df, medians_df], "segment"))
    share_sources = {"share_of_donors": "n_donors", "share_of_giving": "total_lastgift"}
    return summary_df.withColumns(
        {
            name: F.try_divide(source_col, summary_df.agg(F.sum(source_col)).scalar())
            for name, source_col in share_sources.items()
        }
    )


@job
def segment_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all measures by how strongly they differ across value segments and across social segments.

    Includes measures not used for clustering, which help with naming segments. Returns, per segmentation, the
    explained variance ratio of each unimputed measure and its lowest and highest segments.
    """
    donors_df = parse(read_table(spark, data_dir, "donors"), NUMERIC_MEASURES)
    value_model, social_model = run_in_parallel(
        spark,
        lambda: supplied_segmentation(donors_df, data_dir, VALUE),
        lambda: supplied_segmentation(donors_df, data_dir, SOCIAL),
    )
    labelled_df = social_model.label(
        value_model.label(donors_df, VALUE.name), SOCIAL.name
    )
    contrasts_df = explained_variance(
        labelled_df, [VALUE.name, SOCIAL.name], NUMERIC_MEASURES
    )
    return contrasts_df.toDF(
        "segmentation",
        "feature",
        "n_donors",
        "explained",
        "lowest_segment",
        "highest_segment",
    )
