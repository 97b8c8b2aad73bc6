"""Counts, means and standard deviations of numeric columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.sql import quoted
from cohortmill.operators.columns import melt
from cohortmill.runtime import small_table


@dataclass(frozen=True)
class Moments:
    """The count, mean and sum of squared deviations of a set of values.

    Use `+` to merge two sets and `-` to remove a subset (Chan, Golub and LeVeque, 1979).
    """

    n: int = 0
    mean: float | None = None
    squares: float = 0.0

    @property
    def sd_population(self) -> float | None:
        return math.sqrt(self.squares / self.n) if self.n else None

    @property
    def sd_sample(self) -> float | None:
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None

    def __add__(self, other: "Moments") -> "Moments":
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        if not n:
            return Moments()
        delta = other.mean - self.mean
        sum_squares = (
            self.squares + other.squares + delta * delta * self.n * other.n / n
        )
        return Moments(n, self.mean + delta * other.n / n, max(sum_squares, 0.0))

    def __sub__(self, other: "Moments") -> "Moments":
        return self + Moments(-other.n, other.mean, -other.squares)


def exact_mean(col_name: str) -> Column:
    """Return the mean clamped to [min, max], so the mean of a constant column has no rounding error."""
    col_sql = quoted(col_name)
    return F.expr(
        f"double(least(greatest(avg({col_sql}), min({col_sql})), max({col_sql})))"
    )


def moment_aggregates() -> list[Column]:
    """Return aggregate expressions for the `Moments` fields over the `value` column of a melted DataFrame."""
    return [
        F.expr("count(value) AS n"),
        exact_mean("value").alias("mean"),
        F.expr("coalesce(var_pop(value) * count(value), 0) AS squares"),
    ]


def fit_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column's non-null values in a single pass."""
    return {name: moments for name, (moments, _, _) in _summarise(df, cols).items()}


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample and population standard deviations, min and max, ignoring nulls."""
    rows = [
        (
            name,
            moments.n,
            moments.mean,
            moments.sd_sample,
            moments.sd_population,
            min_value,
            max_value,
        )
        for name, (moments, min_value, max_value) in _summarise(df, cols).items()
    ]
    schema = (
        "column_name string, n_values bigint, mean_value double, sd_sample double, sd_population double, "
        "min_value double, max_value double"
    )
    return small_table(df.sparkSession, rows, schema)


def _summarise(
    df: DataFrame, cols: Sequence[str]
) -> dict[str, tuple[Moments, float | None, float | None]]:
    summary = dict.fromkeys(cols, (Moments(), None, None))
    if cols:
        min_max_exprs = F.expr("double(min(value)) AS low"), F.expr(
            "double(max(value)) AS high"
        )
        for row in (
            melt(df, cols)
            .groupBy("position")
            .agg(*moment_aggregates(), *min_max_exprs)
            .collect()
        ):
            summary[cols[row.position]] = (
                Moments(row.n, row.mean, row.squares),
                row.low,
                row.high,
            )
    return summary
