"""Imputation of missing values with constants, means, medians and modes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.sql import number, quoted, text
from cohortmill.operators.columns import melt
from cohortmill.operators.counts import most_frequent
from cohortmill.operators.joins import align_blocks, lookup
from cohortmill.operators.moments import exact_mean, fit_moments
from cohortmill.operators.quantiles import approx_quantiles, exact_quantiles, median_by
from cohortmill.runtime import (
    MAX_MODEL_ROWS,
    collect_small,
    run_in_parallel,
    materialise,
    small_table,
)

APPROX_MEDIAN_RANK_ERROR = 0.0005

FillValue = float | str | None


@dataclass(frozen=True)
class Imputer:
    """A fitted imputer holding the strategy and fill value for each configured column."""

    strategies: Mapping[str, str]
    values: Mapping[str, FillValue]

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill nulls in the configured columns; numeric columns become doubles. Supports streaming DataFrames."""
        return df.withColumns(
            {
                name: _fill_nulls(name, value)
                for name, value in self.values.items()
                if value is not None
            }
        )

    def only(self, cols: Iterable[str]) -> "Imputer":
        """Return an imputer restricted to `cols`, ignoring columns that are not configured."""
        subset = [name for name in cols if name in self.values]
        return Imputer(
            {name: self.strategies[name] for name in subset},
            {name: self.values[name] for name in subset},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                name,
                self.strategies[name],
                *((None, value) if isinstance(value, str) else (value, None)),
            )
            for name, value in self.values.items()
        ]
        return small_table(
            spark,
            rows,
            "column_name string, strategy string, fill_number double, fill_text string",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Imputer":
        rows = collect_small(table, MAX_MODEL_ROWS, "fill values")
        return cls(
            {row.column_name: row.strategy for row in rows},
            {
                row.column_name: (
                    row.fill_number if row.fill_text is None else row.fill_text
                )
                for row in rows
            },
        )


def fit_imputer(
    df: DataFrame,
    strategies: Mapping[str, str],
    constants: Mapping[str, FillValue] | None = None,
) -> Imputer:
    """Compute each column's fill value using its strategy: mean, median, approx_median or mode.

    Mode ties resolve to the smallest value. An all-null column gets no fill value.
    The strategies read different columns, so their passes run in parallel.
    """
    unknown = set(strategies.values()) - set(_STATISTICS)
    if unknown:
        raise ValueError(f"Unknown fill strategies: {', '.join(sorted(unknown))}.")
    types = dict(df.dtypes)
    column_groups = {}
    for name, strategy in strategies.items():
        column_groups.setdefault((strategy, types[name]), []).append(name)
    steps = [
        partial(_STATISTICS[strategy], df, cols)
        for (strategy, _), cols in column_groups.items()
    ]
    values = dict.fromkeys(strategies)
    for fill_values in run_in_parallel(df.sparkSession, *steps):
        values.update(fill_values)
    constants = dict(constants or {})
    return Imputer(
        dict(strategies) | dict.fromkeys(constants, "constant"), values | constants
    )


def impute_constant(df: DataFrame, values: Mapping[str, FillValue]) -> DataFrame:
    """Fill nulls with constants cast to each column's type, e.g. 0 becomes '0' in a string column."""
    return df.withColumns(
        {
            name: F.coalesce(quoted(name), F.lit(value).cast(df.schema[name].dataType))
            for name, value in values.items()
        }
    )


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fit_imputer(df, dict.fromkeys(cols, "mean")).transform(df)


def impute_median(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """Fill nulls with column medians. Approximate medians take one pass and have a rank error of at most 0.05%."""
    return fit_imputer(
        df, dict.fromkeys(cols, "median" if exact else "approx_median")
    ).transform(df)


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fit_imputer(df, dict.fromkeys(cols, "mode")).transform(df)


def impute_by_group(
    df: DataFrame, group: str, strategies: Mapping[str, str]
) -> DataFrame:
    """Fill nulls with per-group statistics, falling back to the global statistic for groups with no values.

    Strategies are mean, median and mode. Rows with a null group key use the global statistic.
    `n_filled` counts the values imputed in each row.
    """
    non_null_group_df = df.filter(F.col(group).isNotNull())

    def compute_group_fills(name: str) -> DataFrame:
        return _GROUP_STATISTICS[strategies[name]](non_null_group_df, group, name).toDF(
            group, f"_fill_{name}"
        )

    global_imputer, group_fills_df = run_in_parallel(
        df.sparkSession,
        lambda: fit_imputer(df, strategies),
        lambda: materialise(
            align_blocks(
                [compute_group_fills(name) for name in strategies], group, "outer"
            )
        ),
    )
    null_flags = [
        f"int({quoted(name)} IS NULL)"
        for name, value in global_imputer.values.items()
        if value is not None
    ]
    filled_df = lookup(df, group_fills_df, [group]).withColumns(
        {name: F.coalesce(quoted(name), quoted(f"_fill_{name}")) for name in strategies}
        | {"n_filled": F.expr(" + ".join(["0", *null_flags]))}
    )
    return global_imputer.transform(filled_df.select(*df.columns, "n_filled"))


def _fill_nulls(name: str, value: float | str) -> Column:
    return F.expr(
        f"coalesce({quoted(name)}, {text(value) if isinstance(value, str) else number(value)})"
    )


def _means(df: DataFrame, cols: Sequence[str]) -> dict[str, FillValue]:
    return {name: moments.mean for name, moments in fit_moments(df, cols).items()}


def _medians(df: DataFrame, cols: Sequence[str]) -> dict[str, FillValue]:
    return {
        name: quantiles.values[0]
        for name, quantiles in exact_quantiles(df, cols, [0.5]).items()
    }


def _approx_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, FillValue]:
    return {
        name: values[0]
        for name, values in approx_quantiles(
            df, cols, [0.5], APPROX_MEDIAN_RANK_ERROR
        ).items()
    }


def _modes(df: DataFrame, cols: Sequence[str]) -> dict[str, FillValue]:
    return {
        cols[position]: mode
        for position, mode in most_frequent(
            melt(df, cols), "position", "value"
        ).collect()
    }


def _mean_by(df: DataFrame, group: str, col: str) -> DataFrame:
    return df.groupBy(group).agg(exact_mean(col))


_STATISTICS = {
    "mean": _means,
    "median": _medians,
    "approx_median": _approx_medians,
    "mode": _modes,
}
_GROUP_STATISTICS = {"mean": _mean_by, "median": median_by, "mode": most_frequent}
