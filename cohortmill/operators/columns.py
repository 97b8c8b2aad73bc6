"""Selecting, dropping, casting and reshaping columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortmill.functions.sql import column_list_sql, quoted, string_array_sql


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise a `ValueError` listing all missing columns, if there are any."""
    existing = set(df.columns)
    missing = [name for name in cols if name not in existing]
    if missing:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}.")


def select_features(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select the given columns in order, ignoring repeated names."""
    unique_cols = list(dict.fromkeys(cols))
    require_columns(df, unique_cols)
    return df.selectExpr(*map(quoted, unique_cols))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike `DataFrame.drop`, raise an error if a column does not exist."""
    require_columns(df, cols)
    return df.drop(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(f"CAST({quoted(name)} AS {dtype})")
            for name, dtype in types.items()
        }
    )


def split_by_type(
    df: DataFrame, key: str, categorical: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into numeric and categorical DataFrames, each including the key.

    `categorical` lists numeric columns, such as ratings, to treat as categorical.
    """
    require_columns(df, [key, *categorical])
    features = [field for field in df.schema if field.name != key]
    numeric_cols = [
        f.name
        for f in features
        if isinstance(f.dataType, NumericType) and f.name not in categorical
    ]
    categorical_cols = [
        field.name for field in features if field.name not in numeric_cols
    ]
    return select_features(df, [key, *numeric_cols]), select_features(
        df, [key, *categorical_cols]
    )


def feature_views(
    df: DataFrame, keys: Sequence[str], views: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Return one DataFrame per named group of columns, each including the keys."""
    return {name: select_features(df, [*keys, *cols]) for name, cols in views.items()}


def apply_preserving_columns(
    df: DataFrame, cols: Sequence[str], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a row-wise `step` that overwrites `cols`, then restore their original values without a join."""
    result = step(df.withColumn("_before", F.expr(f"struct({column_list_sql(cols)})")))
    return result.withColumns(
        {name: F.expr(f"_before.{quoted(name)}") for name in cols}
    ).drop("_before")


def melt(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot `cols` into `(*id_cols, position, value)` rows, where `position` indexes `cols`.

    Aggregating this long format by position compiles to one small loop for any number
    of columns. With several aggregates per column of a wide table, Spark skips code generation.
    """
    return df.selectExpr(
        *map(quoted, id_cols),
        f"posexplode(array({column_list_sql(cols)})) AS (position, value)",
    )


def column_name_at(cols: Sequence[str], position: str = "position") -> Column:
    """Map a position produced by `melt` back to its column name."""
    return F.expr(f"{string_array_sql(cols)}[{quoted(position)}]")


def find_duplicate_columns(
    df: DataFrame, cols: Sequence[str], key: str
) -> dict[str, str]:
    """Map each duplicate column to the first column with the same value on every row.

    Numbers are compared by value, so 3 equals 3.0, and comparisons are null-safe.
    One pass fingerprints every column together with the row key. Only columns
    with the same fingerprint are then compared value by value.
    """

    def get_type_family(name: str) -> str:
        data_type = df.schema[name].dataType
        return (
            "number" if isinstance(data_type, NumericType) else data_type.simpleString()
        )

    exprs = [
        (
            f"double({quoted(col)})"
            if get_type_family(col) == "number"
            else f"hash({quoted(col)})"
        )
        for col in cols
    ]
    long_df = df.selectExpr(
        f"{quoted(key)} AS key",
        f"posexplode(array({', '.join(exprs)})) AS (position, value)",
    )
    # Adding 0 normalises -0.0 to 0.0.
    fingerprints_df = long_df.groupBy("position").agg(
        F.expr("bit_xor(xxhash64(key, value + 0))")
    )
    fingerprints = {
        cols[position]: fingerprint
        for position, fingerprint in fingerprints_df.collect()
    }
    candidate_pairs = [
        (name, earlier)
        for position, name in enumerate(cols)
        for earlier in cols[:position]
        if get_type_family(name) == get_type_family(earlier)
        and fingerprints.get(name) == fingerprints.get(earlier)
    ]
    if not candidate_pairs:
        return {}
    mismatches = df.selectExpr(
        *(f"count_if(NOT {quoted(a)} <=> {quoted(b)})" for a, b in candidate_pairs)
    ).first()
    duplicates = {}
    for (name, earlier), n_mismatches in zip(candidate_pairs, mismatches):
        if n_mismatches == 0:
            duplicates.setdefault(name, earlier)
    return duplicates


def drop_duplicate_columns(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Drop columns in `cols` whose values duplicate an earlier one, regardless of name."""
    return df.drop(*find_duplicate_columns(df, cols, key))
