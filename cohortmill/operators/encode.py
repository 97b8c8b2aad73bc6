"""Encoding of dates and categorical columns. All operators are projections and support streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.codes import collapse_levels, indicator, recode
from cohortmill.functions.dates import age_in_year, parse_iso_date


def parse_dates(
    df: DataFrame, cols: Sequence[str], fmt: str | None = None, strict: bool = True
) -> DataFrame:
    """Parse string columns as dates using `fmt`, or exactly yyyy-MM-dd by default.

    Nulls are preserved. Unparseable values fail the job if `strict`, and become null otherwise.
    """

    def parse_column(name: str) -> Column:
        date = F.try_to_date(name, fmt) if fmt else parse_iso_date(name)
        if not strict:
            return date
        parse_error = F.raise_error(
            F.concat(F.lit(f"Unreadable date in {name}: "), name)
        )
        return F.coalesce(date, F.when(F.col(name).isNotNull(), parse_error))

    return df.withColumns({name: parse_column(name) for name in cols})


def age_from_date(
    df: DataFrame, col: str, as_of_year: int, name: str = "age"
) -> DataFrame:
    """Replace a date of birth with the age reached in `as_of_year`."""
    return df.withColumn(name, age_in_year(col, as_of_year)).drop(col)


def recode_binary(
    df: DataFrame, mappings: Mapping[str, Mapping[str | None, int]]
) -> DataFrame:
    """Map each column's codes to integers. A `None` key matches null, and unmapped codes become null."""
    return df.withColumns(
        {name: recode(name, mapping) for name, mapping in mappings.items()}
    )


def collapse_categories(
    df: DataFrame, col: str, values: Sequence[str], replacement: str
) -> DataFrame:
    """Merge the codes in `values` into `replacement`, leaving other codes unchanged."""
    return df.withColumn(col, collapse_levels(col, values, replacement))


def weighted_indicators(
    df: DataFrame, col: str, weights: Mapping[str, int]
) -> DataFrame:
    """Add a `<col>_<level>` column per level, set to the level's weight for matching rows and 0 otherwise."""
    return df.withColumns(
        {
            indicator_name(col, level): indicator(col, [level], weight)
            for level, weight in weights.items()
        }
    )


def dummy_encode(df: DataFrame, col: str, levels: Mapping[str, str]) -> DataFrame:
    """Add a 0/1 column for each `{name: level}`. Any other level is the all-zero baseline."""
    return df.withColumns(
        {name: indicator(col, [level]) for name, level in levels.items()}
    )


def prefix_one_hot(
    df: DataFrame,
    col: str,
    prefixes: Mapping[str, str],
    allowed: Sequence[str] | None = None,
) -> DataFrame:
    """Add a 0/1 column for each `{name: prefix}`. If `allowed` is given, codes outside it encode as all zeros."""

    def starts_with(prefix: str) -> Column:
        if allowed is None:
            return F.when(F.col(col).startswith(prefix), 1).otherwise(0)
        return indicator(col, [code for code in allowed if code.startswith(prefix)])

    return df.withColumns(
        {name: starts_with(prefix) for name, prefix in prefixes.items()}
    )


def indicator_name(col: str, level: str) -> str:
    return f"{col}_{level.lower()}"
