"""Reports on manually assigned groups: donors belong to mailing cells, and cells belong to programmes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.missing import text_or_empty
from cohortmill.jobs import job
from cohortmill.operators.clustering.centres import kmeans_assign
from cohortmill.operators.joins import attach_labels, lookup
from cohortmill.operators.missing import drop_null_rows
from cohortmill.operators.profiles import (
    category_lift,
    cluster_profile_long,
    micro_clusters_per_segment,
)
from cohortmill.operators.validation import agreement, silhouette
from cohortmill.plans.cleaning import parse
from cohortmill.plans.settings import VALUE, VALUE_FEATURES
from cohortmill.plans.supplied import fit_feature_space, prepare_space_and_centres
from cohortmill.sources.tables import DONOR_ID, read_table
from cohortmill.sources.workspace import Workspace

PROFILED_CODES = ("homeownr", "gender", "domain_code", "major", "pepstrfl", "chapter")


@job
def export_segment_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export members and their giving features for the mailing house, partitioned by programme.

    Writes and returns the `members` table. Donors whose cell has no programme are excluded.
    """
    donors_df = parse(
        read_table(spark, data_dir, "donors"), [DONOR_ID, "chapter", *VALUE_FEATURES]
    )
    members_df = attach_labels(
        _load_donor_programmes(spark, data_dir), donors_df, DONOR_ID
    )
    # Not every string is a valid directory name, so partition by a URL-encoded copy and keep the original column.
    export_df = members_df.withColumn("programme_folder", F.url_encode("programme"))
    return (
        Workspace(spark, out_dir)
        .write("members", export_df, partition_by=["programme_folder"])
        .select(*members_df.columns)
    )


@job
def programme_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count donors and non-empty cells per programme, grouping unassigned donors under a null programme."""
    donors_df = read_table(spark, data_dir, "donors").select(DONOR_ID)
    donor_cells_df = attach_labels(
        donors_df, read_table(spark, data_dir, "donor_cells"), DONOR_ID, "left"
    )
    labelled_df = lookup(
        donor_cells_df, read_table(spark, data_dir, "mail_cells"), ["cell_id"]
    )
    sizes_df = micro_clusters_per_segment(labelled_df, "programme", "cell_id").toDF(
        "programme", "n_donors", "n_cells"
    )
    return sizes_df.withColumn(
        "share", F.col("n_donors") / donors_df.agg(F.count("*")).scalar()
    )


@job
def cell_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each giving feature per mailing cell, in original and standardised units.

    Returns one row per cell and feature. Donors without a cell are still included when fitting the scaler.
    """
    donors_df = read_table(spark, data_dir, "donors").select(DONOR_ID, *VALUE_FEATURES)
    feature_space = fit_feature_space(donors_df, VALUE_FEATURES)
    labelled_df = attach_labels(
        drop_null_rows(feature_space.fill(donors_df)),
        _load_donor_cells(spark, data_dir),
        DONOR_ID,
    )
    # Scaling is linear, so standardise each cell's mean instead of every donor row.
    return (
        cluster_profile_long(labelled_df, "cell_id", VALUE_FEATURES)
        .join(F.broadcast(feature_space.scaler.to_table(spark)), "feature")
        .selectExpr(
            "cell_id",
            "feature",
            "n_rows AS n_donors",
            "coalesce(try_divide(average - mean, deviation), 0) AS average",
            "average AS raw_average",
        )
    )


@job
def programme_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which donor categories are over- or under-represented in each programme relative to all programmes.

    Returns one row per programme, column and value with its `share` of the programme and that share's `lift`.
    """
    donors_df = read_table(spark, data_dir, "donors")
    codes_df = donors_df.select(
        DONOR_ID, *(text_or_empty(name).alias(name) for name in PROFILED_CODES)
    )
    lift_df = category_lift(
        attach_labels(codes_df, _load_donor_programmes(spark, data_dir), DONOR_ID),
        "programme",
        PROFILED_CODES,
    )
    return lift_df.withColumnsRenamed({"value": "code_value", "n_rows": "n_donors"})


@job
def programme_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well programmes are separated by their donors' giving features.

    Returns each programme's mean silhouette score, from -1 to 1, and the number of its donors who are closer to
    another programme.
    """
    donors_df = read_table(spark, data_dir, "donors").select(DONOR_ID, *VALUE_FEATURES)
    scaled_df = fit_feature_space(donors_df, VALUE_FEATURES).complete(donors_df)
    labelled_df = attach_labels(
        scaled_df, _load_donor_programmes(spark, data_dir), DONOR_ID
    )
    return silhouette(labelled_df, "programme", VALUE_FEATURES).withColumnRenamed(
        "n_rows", "n_donors"
    )


@job
def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the manually assigned cells and the clusters from the supplied value centres.

    Returns one row with the adjusted Rand index (0 for chance agreement, 1 for a perfect match) and the
    purity.
    """
    donors_df = read_table(spark, data_dir, "donors").select(DONOR_ID, *VALUE_FEATURES)
    feature_space, centres = prepare_space_and_centres(donors_df, data_dir, VALUE)
    labelled_df = attach_labels(
        kmeans_assign(feature_space.complete(donors_df), centres),
        _load_donor_cells(spark, data_dir),
        DONOR_ID,
    )
    return agreement(labelled_df, "cell_id", "centre_id").toDF(
        "n_donors", "n_cells", "n_centres", "adjusted_rand", "purity"
    )


def _load_donor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `(donor_id, cell_id)` for donors assigned to a cell."""
    return (
        read_table(spark, data_dir, "donor_cells")
        .select(DONOR_ID, "cell_id")
        .filter("cell_id IS NOT NULL")
    )


def _load_donor_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `(donor_id, cell_id, programme)` for donors whose cell belongs to a programme."""
    cell_programmes_df = (
        read_table(spark, data_dir, "mail_cells")
        .select("cell_id", "programme")
        .filter("programme IS NOT NULL")
    )
    return lookup(
        _load_donor_cells(spark, data_dir), cell_programmes_df, ["cell_id"], "inner"
    )
