"""Clean raw donor records into imputed, recoded and encoded features.

Each step processes only the requested study columns, so a job that needs five
features does not read or fit the other forty.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.jobs import job
from cohortmill.operators import encode as encoders
from cohortmill.operators.columns import select_features
from cohortmill.operators.impute import (
    Imputer,
    fit_imputer,
    impute_by_group,
    impute_median,
)
from cohortmill.operators.missing import missing_to_null, null_profile, row_null_count
from cohortmill.plans import settings
from cohortmill.runtime import run_in_parallel
from cohortmill.sources.tables import (
    CODES,
    DATE_TEXTS,
    DONOR_ID,
    MEASURES,
    UPDATE_ID,
    read_table,
)
from cohortmill.sources.workspace import Workspace

CLEAN_COLUMNS = (
    *MEASURES,
    *"age homeownr major pepstrfl gender domain_code mdmaud_r mdmaud_f mdmaud_a mdmaud lastdate maxadate".split(),
)
GROUP_IMPUTED_COLUMNS = ("income", "timelag", "wealth2", "domain_code")
HIGH_CARDINALITY_COLUMNS = ("timelag", "minramnt", "avggift", "lastgift")


def parse(
    raw_df: DataFrame, cols: Iterable[str], as_of_year: int = settings.AS_OF_YEAR
) -> DataFrame:
    """Select the source columns for `cols`, convert missing values to null, parse dates and derive age."""
    source_df = select_features(
        raw_df, (settings.DERIVED_FROM.get(name, name) for name in cols)
    )
    normalised_df = missing_to_null(
        source_df,
        _existing_columns(source_df, [DONOR_ID, UPDATE_ID, *MEASURES, *CODES]),
    )
    parsed_df = encoders.parse_dates(
        normalised_df, _existing_columns(source_df, DATE_TEXTS), strict=False
    )
    return (
        encoders.age_from_date(parsed_df, "dob", as_of_year)
        if "dob" in source_df.columns
        else parsed_df
    )


def fit_donor_imputer(parsed_df: DataFrame) -> Imputer:
    """Fit the imputer on all records, before recoding and outlier removal."""
    strategies = {
        name: settings.FILL_STRATEGIES[name]
        for name in _existing_columns(parsed_df, settings.FILL_STRATEGIES)
    }
    constants = {
        name: settings.FLAG_FILLS[name]
        for name in _existing_columns(parsed_df, settings.FLAG_FILLS)
    }
    return fit_imputer(parsed_df, strategies, constants)


def impute_and_encode(
    parsed_df: DataFrame, imputer: Imputer, cols: Sequence[str]
) -> DataFrame:
    """Impute, recode and encode parsed records, then select `cols`. Supports streaming DataFrames."""
    code_maps = {
        name: dict(settings.BINARY_CODES[name])
        for name in _existing_columns(parsed_df, settings.BINARY_CODES)
    }
    # Impute flags during recoding so that a literal '0' in the input is still treated as an unknown code.
    for name in _existing_columns(parsed_df, settings.FLAG_FILLS):
        code_maps[name][None] = int(imputer.values[name])
    df = encoders.recode_binary(
        imputer.only(_existing_columns(parsed_df, settings.FILL_STRATEGIES)).transform(
            parsed_df
        ),
        code_maps,
    )
    if "gender" in parsed_df.columns:
        df = encoders.collapse_categories(
            df, "gender", settings.OTHER_GENDERS, settings.GENDER_DUMMIES["other"]
        )

    cols_to_encode = {
        settings.DERIVED_FROM[name] for name in cols if name in settings.INDICATORS
    }
    for name, weights in settings.MAJOR_DONOR_WEIGHTS.items():
        if name in cols_to_encode:
            df = encoders.weighted_indicators(df, name, weights)
    if "gender" in cols_to_encode:
        df = encoders.dummy_encode(df, "gender", settings.GENDER_DUMMIES)
    if "domain_code" in cols_to_encode:
        df = encoders.prefix_one_hot(
            df, "domain_code", settings.DOMAIN_PREFIXES, settings.DOMAIN_CODES
        )
    return select_features(df, cols)


def clean(raw_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Clean all records with an imputer fitted on those same records, and return `cols`.

    `cols` may include study columns, age, indicators and passthrough columns.
    """
    parsed_df = parse(raw_df, cols)
    return impute_and_encode(parsed_df, fit_donor_imputer(parsed_df), cols)


@job
def clean_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all donors with missing values imputed, dates parsed, age derived and binary codes made numeric.

    Income is imputed with the mean, timelag and age with the median, and categorical columns with the mode.
    Columns too sparse to impute are dropped; other missing values and unknown binary codes are returned as
    null.
    """
    return clean(read_table(spark, data_dir, "donors"), [DONOR_ID, *CLEAN_COLUMNS])


@job
def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each donor's major-donor status, gender and urbanicity as numeric indicators.

    Returns 18 columns. Major-donor levels are weighted, and unknown codes are encoded as all zeros.
    """
    return clean(
        read_table(spark, data_dir, "donors"), [DONOR_ID, *settings.INDICATORS]
    )


@job
def fill_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the fill value of each imputed column so that later records can be cleaned consistently.

    Writes and returns the `fill_values` table, with each column's strategy, fill value and null count. Load it
    with `Imputer.from_table`.
    """
    parsed_df = parse(
        read_table(spark, data_dir, "donors"),
        [*settings.FILL_STRATEGIES, *settings.FLAG_FILLS],
    )
    imputer, profile_df = run_in_parallel(
        spark, lambda: fit_donor_imputer(parsed_df), lambda: null_profile(parsed_df)
    )
    fill_values_df = imputer.to_table(spark).join(
        F.broadcast(profile_df.select("column_name", "n_missing")), "column_name"
    )
    return Workspace(spark, out_dir).write("fill_values", fill_values_df.coalesce(1))


@job
def impute_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values per mailing list, since donors on the same list are more alike than donors overall.

    Falls back to the global fill value for donors without a list and for lists with no non-null values. Returns
    all donors with the four imputed columns and the number of values imputed.
    """
    parsed_df = parse(
        read_table(spark, data_dir, "donors"),
        [DONOR_ID, "list_id", *GROUP_IMPUTED_COLUMNS],
    )
    return impute_by_group(
        parsed_df,
        "list_id",
        {name: settings.FILL_STRATEGIES[name] for name in GROUP_IMPUTED_COLUMNS},
    )


@job
def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the high-cardinality giving columns with approximate medians computed in a single pass.

    Each median has a rank error of at most 0.05%. Returns all donors with the four columns and a per-row count
    of missing values.
    """
    parsed_df = parse(
        read_table(spark, data_dir, "donors"), [DONOR_ID, *HIGH_CARDINALITY_COLUMNS]
    )
    return impute_median(
        row_null_count(parsed_df, HIGH_CARDINALITY_COLUMNS).drop("missing_columns"),
        HIGH_CARDINALITY_COLUMNS,
        exact=False,
    )


def _existing_columns(df: DataFrame, cols: Iterable[str]) -> list[str]:
    available_cols = set(df.columns)
    return [name for name in cols if name in available_cols]
