"""Operators for detecting, counting and dropping missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortmill.functions.missing import is_missing_sql, value_or_null
from cohortmill.functions.sql import quoted, text
from cohortmill.operators.columns import require_columns
from cohortmill.runtime import small_table

SPARSE_PCT = 40


def missing_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace blank strings, NaN and infinities with null. Other strings are not trimmed.

    The fitting operators treat only null as missing, so apply this to raw data first.

    On a wide table, include the key columns even though their values do not change. Spark
    generates a separate method for a projection that checks every column, which
    keeps the stage's generated code small enough for the JVM to compile.
    """
    cols = df.columns if cols is None else cols
    require_columns(df, cols)
    return df.withColumns(
        {name: value_or_null(name, df.schema[name].dataType) for name in cols}
    )


def blank_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace strings that are empty or contain only Unicode whitespace with null."""
    cols = df.columns if cols is None else cols
    require_columns(df, cols)
    return missing_to_null(
        df, [name for name in cols if isinstance(df.schema[name].dataType, StringType)]
    )


def drop_null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `cols`.

    Avoids `DataFrame.dropna`, which checks all columns in one predicate. When a projection
    follows that predicate, the number of constraints Spark infers doubles with every column.
    """
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in cols or df.columns)
    )


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return `(column_name, n_rows, n_missing, pct_missing)` for each column, in column order."""
    cols = list(cols or df.columns)
    n_rows, missing_counts = count_missing(df, cols)
    rows = [
        (name, n_rows, n, 100 * n / n_rows if n_rows else None)
        for name, n in missing_counts.items()
    ]
    return small_table(
        df.sparkSession,
        rows,
        "column_name string, n_rows bigint, n_missing bigint, pct_missing double",
    )


def count_missing(df: DataFrame, cols: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and the missing value count per column, computed in a single pass."""
    count_exprs = [f"count_if({predicate})" for predicate in _missing_sql(df, cols)]
    n_rows, *missing_counts = df.selectExpr("count(*)", *count_exprs).first()
    return n_rows, dict(zip(cols, missing_counts, strict=True))


def null_total(df: DataFrame, cols: Sequence[str] | None = None) -> int:
    """Return the total number of missing values across `cols` (all columns by default)."""
    return sum(count_missing(df, cols or df.columns)[1].values())


def null_profile_by(df: DataFrame, group_col: str, cols: Sequence[str]) -> DataFrame:
    """Return `(group_col, column_name, n_rows, n_missing)` for each group and column. Supports streaming."""
    struct_exprs = (
        f"named_struct('column_name', {text(name)}, 'n_rows', count(*), 'n_missing', count_if({predicate}))"
        for name, predicate in zip(cols, _missing_sql(df, cols))
    )
    wide_df = df.groupBy(group_col).agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS entries")
    )
    return wide_df.select(group_col, F.inline("entries"))


def is_sparse(
    n_missing: Column | int, n_rows: Column | int, min_pct: int = SPARSE_PCT
) -> Column | bool:
    """Check whether at least `min_pct` percent of values are missing. Integer arithmetic keeps the threshold exact."""
    return (n_rows > 0) & (n_missing * 100 >= n_rows * min_pct)


def sparse_columns(
    n_rows: int, missing_counts: Mapping[str, int], min_pct: int = SPARSE_PCT
) -> list[str]:
    """Return the names of the sparse columns, given the output of `count_missing`."""
    return [
        name
        for name, n_missing in missing_counts.items()
        if is_sparse(n_missing, n_rows, min_pct)
    ]


def drop_sparse_columns(
    df: DataFrame, min_pct: int = SPARSE_PCT, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop columns that are at least `min_pct` percent missing, except those in `keep`."""
    n_rows, missing_counts = count_missing(
        df, [name for name in df.columns if name not in keep]
    )
    return df.drop(*sparse_columns(n_rows, missing_counts, min_pct))


def row_null_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Add each row's `n_missing` and the comma-separated `missing_columns`, in the order of `cols`."""
    cols = list(cols or df.columns)
    predicates = _missing_sql(df, cols)
    names_sql = ", ".join(
        f"if({predicate}, {text(name)}, NULL)"
        for name, predicate in zip(cols, predicates)
    )
    return df.selectExpr(
        "*",
        f"{' + '.join(f'int({predicate})' for predicate in predicates)} AS n_missing",
        f"concat_ws(',', {names_sql}) AS missing_columns",
    )


def _missing_sql(df: DataFrame, cols: Sequence[str]) -> list[str]:
    require_columns(df, cols)
    return [is_missing_sql(name, df.schema[name].dataType) for name in cols]
