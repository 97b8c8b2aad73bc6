"""Distribution statistics for the columns of the donor master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.jobs import job
from cohortmill.operators import counts, distributions, moments
from cohortmill.operators.missing import blank_to_null
from cohortmill.operators.quantiles import approx_quartiles_by
from cohortmill.operators.scale import zscore
from cohortmill.plans import settings
from cohortmill.plans.cleaning import clean, parse
from cohortmill.sources.tables import CODES, DONOR_ID, MEASURES, read_table

CATEGORICAL_COLUMNS = (*CODES, "chapter", "tract")
GIFT_AMOUNTS = ("minramnt", "avggift", "lastgift")
QUARTILE_RANK_ERROR = 0.002
FREQUENT_TRACT_SHARE = 0.001


@job
def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviations and range of each measure before imputation."""
    return moments.column_moments(
        parse(read_table(spark, data_dir, "donors"), MEASURES), MEASURES
    )


@job
def zscore_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all numeric measures to z-scores.

    Returns all donors. Missing values are not imputed, and constant columns become null.
    """
    measures_df = parse(
        read_table(spark, data_dir, "donors"), [DONOR_ID, *settings.NUMERIC_MEASURES]
    )
    return zscore(measures_df, settings.NUMERIC_MEASURES)


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full frequency table of each categorical column, most frequent value first.

    Returns one row per column and distinct value with its count, share and rank. Case- and whitespace-sensitive.
    """
    donors_df = blank_to_null(
        read_table(spark, data_dir, "donors"), CATEGORICAL_COLUMNS
    )
    counts_df = counts.value_counts(donors_df, CATEGORICAL_COLUMNS)
    return counts_df.withColumnsRenamed({"value": "code_value", "n_rows": "n_donors"})


@job
def approx_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracts that contain at least 0.1% of donors, using only sketches.

    The count error is at most 0.02% of the donors with a tract. Each row also includes the approximate distinct
    count of tracts.
    """
    donors_df = blank_to_null(read_table(spark, data_dir, "donors"), ["tract"])
    counts_df = counts.frequent_values(donors_df, "tract", FREQUENT_TRACT_SHARE)
    return counts_df.withColumnsRenamed({"value": "tract", "n_rows": "n_donors"})


@job
def with_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each donor's mailing list size and flag lists that are too small for reliable analysis."""
    group_sizes_df = counts.with_group_size(
        read_table(spark, data_dir, "donors").select(DONOR_ID, "list_id"), "list_id"
    )
    return group_sizes_df.withColumn(
        "is_small", F.col("group_size") <= settings.SMALL_GROUP_SIZE
    )


@job
def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each cleaned measure to identify long-tailed columns.

    Returns exact quartiles, whiskers based on per-column IQR multipliers, and the number of values beyond them.
    """
    iqr_multipliers = {
        name: settings.WHISKERS.get(name, settings.DEFAULT_WHISKER)
        for name in settings.PLOTTED_COLUMNS
    }
    return distributions.box_stats(_load_plot_data(spark, data_dir), iqr_multipliers)


@job
def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each cleaned measure.

    Returns counts and densities for up to 50 equal-width bins per column, including empty bins.
    """
    return distributions.histogram(
        _load_plot_data(spark, data_dir), settings.PLOTTED_COLUMNS
    )


@job
def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density curve to overlay on each cleaned measure's histogram.

    Returns a Gaussian kernel density estimate at 200 points per column, computed from all donors.
    """
    return distributions.density_curve(
        _load_plot_data(spark, data_dir), settings.PLOTTED_COLUMNS
    )


@job
def approx_quartiles_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of gift amounts per mailing list.

    Counts, minimums and maximums are exact; quartiles have a rank error of at most 0.2%.
    """
    gifts_df = parse(read_table(spark, data_dir, "donors"), ["list_id", *GIFT_AMOUNTS])
    return approx_quartiles_by(gifts_df, "list_id", GIFT_AMOUNTS, QUARTILE_RANK_ERROR)


def _load_plot_data(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = clean(read_table(spark, data_dir, "donors"), settings.PLOTTED_COLUMNS)
    return cleaned_df.withColumns(
        {name: F.expr(f"double({name} > 0)") for name in settings.PLOTTED_AS_PRESENCE}
    )
