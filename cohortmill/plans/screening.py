"""Detect outlier donors that would distort a segmentation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortmill.jobs import job
from cohortmill.operators import outliers
from cohortmill.operators.clustering.centres import Centres
from cohortmill.operators.columns import select_features
from cohortmill.operators.impute import Imputer
from cohortmill.plans.cleaning import clean, fit_donor_imputer, parse, impute_and_encode
from cohortmill.plans.settings import (
    N_SIGMA,
    SCREEN_CLUSTERS,
    SCREEN_FEATURES,
    SCREEN_STARTS,
    SEED,
    SIGMA_COLUMNS,
    SMALL_GROUP_SIZE,
)
from cohortmill.sources.tables import DONOR_ID, read_table

CLUSTER_OUTLIER_COLUMNS = (DONOR_ID, "centre_id", "cluster_size", "outlier_multi")


def clean_and_flag(
    donors_df: DataFrame, cols: Sequence[str]
) -> tuple[DataFrame, Imputer]:
    """Return cleaned `cols` and the five-sigma flag `outlier_uni` for all donors, along with the fitted imputer."""
    required_cols = [*cols, *SIGMA_COLUMNS]
    parsed_df = parse(donors_df, required_cols)
    imputer = fit_donor_imputer(parsed_df)
    flagged_df = outliers.sigma_outliers(
        impute_and_encode(parsed_df, imputer, required_cols), SIGMA_COLUMNS, N_SIGMA
    )
    return select_features(flagged_df, [*cols, "outlier_uni"]), imputer


def clean_inliers(
    donors_df: DataFrame, cols: Sequence[str]
) -> tuple[DataFrame, Imputer]:
    """Return cleaned `cols` with five-sigma outliers removed, along with the imputer fitted on all donors."""
    flagged_df, imputer = clean_and_flag(donors_df, cols)
    return (
        outliers.filter_inliers(flagged_df, ["outlier_uni"]).drop("outlier_uni"),
        imputer,
    )


@job
def sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag univariate upper-tail outliers in the long-tailed columns and list the columns that triggered the flag.

    A value is an outlier if it is more than five sample standard deviations above the column mean. Returns all
    donors with `outlier_uni` and `breached`, a comma-separated list of column names.
    """
    cleaned_df = clean(
        read_table(spark, data_dir, "donors"), [DONOR_ID, *SIGMA_COLUMNS]
    )
    return outliers.sigma_outliers(cleaned_df, SIGMA_COLUMNS, N_SIGMA).select(
        DONOR_ID, "outlier_uni", "breached"
    )


@job
def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many donors each five-sigma threshold removes and the effect on means and standard deviations.

    Returns one row per screened column. `n_only` counts the donors who are outliers in that column and no
    other.
    """
    return outliers.sigma_impact(
        clean(read_table(spark, data_dir, "donors"), SIGMA_COLUMNS),
        SIGMA_COLUMNS,
        N_SIGMA,
    )


@job
def small_cluster_outliers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Flag donors in small k-means clusters as multivariate outliers.

    Standardises the 22 cleaned measures, fits 70 clusters and flags those with at most 200 donors. Returns each
    donor's cluster, the cluster size and `outlier_multi`, all of which are null if a feature is missing.
    """
    cleaned_df = clean(
        read_table(spark, data_dir, "donors"), [DONOR_ID, *SCREEN_FEATURES]
    )
    flagged_df = outliers.small_cluster_outliers(
        cleaned_df,
        SCREEN_FEATURES,
        SCREEN_CLUSTERS,
        SMALL_GROUP_SIZE,
        SCREEN_STARTS,
        seed=seed,
    )
    return flagged_df.select(*CLUSTER_OUTLIER_COLUMNS)


@job
def small_clusters_from_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag small-cluster outliers using supplied initial centres, so the flags are reproducible for audits.

    Returns the same columns as `small_cluster_outliers`, with centre IDs from the `screen_starts` table.
    """
    initial_centres = Centres.from_table(
        read_table(spark, data_dir, "screen_starts"), SCREEN_FEATURES
    )
    cleaned_df = clean(
        read_table(spark, data_dir, "donors"), [DONOR_ID, *SCREEN_FEATURES]
    )
    flagged_df = outliers.small_cluster_outliers(
        cleaned_df, SCREEN_FEATURES, max_size=SMALL_GROUP_SIZE, start=initial_centres
    )
    return flagged_df.select(*CLUSTER_OUTLIER_COLUMNS)
