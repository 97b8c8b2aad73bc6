"""Standardising columns by their mean and population standard deviation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.sql import number, quoted
from cohortmill.operators.columns import require_columns
from cohortmill.operators.moments import fit_moments
from cohortmill.runtime import MAX_MODEL_ROWS, collect_small, small_table


@dataclass(frozen=True)
class Scaler:
    """The fitted mean and population standard deviation of each feature.

    MLlib's StandardScaler uses the sample standard deviation and requires vector columns. This
    scaler is a projection over scalar columns, so it also supports streaming.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    def transform(self, df: DataFrame, constant: float | None = 0.0) -> DataFrame:
        """Standardise the features, preserving nulls. Features with zero variance at fit time map to `constant`."""
        require_columns(df, self.means)
        return df.withColumns(
            {name: self._standardised(name, constant) for name in self.means}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, mean, self.deviations[name]) for name, mean in self.means.items()
        ]
        return small_table(spark, rows, "feature string, mean double, deviation double")

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        rows = collect_small(df, MAX_MODEL_ROWS, "scaled features")
        return cls(
            {row.feature: row.mean for row in rows},
            {row.feature: row.deviation for row in rows},
        )

    def _standardised(self, col_name: str, constant: float | None) -> Column:
        if self.deviations[col_name] == 0:
            return F.expr(f"if({quoted(col_name)} IS NULL, NULL, {number(constant)})")
        return F.expr(
            f"({quoted(col_name)} - {number(self.means[col_name])}) / {number(self.deviations[col_name])}"
        )


def standard_scale(df: DataFrame, cols: Sequence[str]) -> Scaler:
    """Fit a scaler on the non-null values of each column in a single pass."""
    moments = fit_moments(df, cols)
    return Scaler(
        {name: m.mean for name, m in moments.items()},
        {name: m.sd_population for name, m in moments.items()},
    )


def zscore(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace the values in `cols` with their z-scores. Constant columns become null."""
    return standard_scale(df, cols).transform(df, constant=None)
