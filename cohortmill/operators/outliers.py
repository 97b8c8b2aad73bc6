"""Univariate (upper-tail) and multivariate (cluster-based) outlier detection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.sql import (
    value_at_position_sql,
    map_int_values,
    number,
    quoted,
    text,
)
from cohortmill.operators.clustering.centres import Centres, kmeans_assign
from cohortmill.operators.clustering.kmeans import (
    MAX_ITERATIONS,
    kmeans_fit,
    kmeans_refine,
)
from cohortmill.operators.columns import apply_preserving_columns, melt, column_name_at
from cohortmill.operators.missing import drop_null_rows
from cohortmill.operators.moments import fit_moments
from cohortmill.operators.scale import Scaler, standard_scale
from cohortmill.runtime import MAX_MODEL_ROWS, collect_small, small_table
from cohortmill.sources.workspace import Workspace


@dataclass(frozen=True)
class UpperLimits:
    """Per-column thresholds above which a value is an outlier; None means no limit.

    Nulls never breach a limit. All methods avoid shuffles and support streaming.
    """

    limits: Mapping[str, float | None]

    def any_breached(self) -> Column:
        return F.expr(f"({' OR '.join(map(self._breach_sql, self.limits))}) IS TRUE")

    def n_breached(self) -> Column:
        return F.expr(
            " + ".join(f"if({self._breach_sql(name)}, 1, 0)" for name in self.limits)
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add `outlier_uni` (1 if any limit is breached) and `breached` (comma-separated column names)."""
        names_sql = ", ".join(
            f"if({self._breach_sql(name)}, {text(name)}, NULL)" for name in self.limits
        )
        return df.withColumns(
            {
                "outlier_uni": self.any_breached().cast("int"),
                "breached": F.expr(f"concat_ws(',', {names_sql})"),
            }
        )

    def breaches(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return `(*id_cols, column_name, observed, upper_limit)` for every value above its limit."""
        cols = list(self.limits)
        long_df = melt(df, cols, id_cols).select(
            *id_cols,
            column_name_at(cols).alias("column_name"),
            F.col("value").alias("observed"),
            F.expr(value_at_position_sql(self.limits.values())).alias("upper_limit"),
        )
        return long_df.filter("observed > upper_limit")

    def to_table(self, spark: SparkSession) -> DataFrame:
        return small_table(
            spark, self.limits.items(), "column_name string, upper_limit double"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "UpperLimits":
        return cls(dict(collect_small(df, MAX_MODEL_ROWS, "limits")))

    def _breach_sql(self, col_name: str) -> str:
        return f"{quoted(col_name)} > {number(self.limits[col_name])}"


def fit_sigma_limits(
    df: DataFrame, cols: Sequence[str | tuple[str, str]], n_sigma: float = 5
) -> UpperLimits:
    """Fit upper limits at `n_sigma` sample standard deviations above the mean. Constant columns get no limit.

    A `(target_col, source_col)` entry checks the target column against the limit fitted on the source column.
    A column with multiple rules gets the lowest of its limits.
    """
    rules = [(entry, entry) if isinstance(entry, str) else entry for entry in cols]
    moments = fit_moments(
        df, list(dict.fromkeys(source_col for _, source_col in rules))
    )
    limits_by_col = {target_col: [] for target_col, _ in rules}
    for target_col, source_col in rules:
        if stddev := moments[source_col].sd_sample:
            limits_by_col[target_col].append(
                moments[source_col].mean + n_sigma * stddev
            )
    return UpperLimits(
        {
            target_col: min(limits, default=None)
            for target_col, limits in limits_by_col.items()
        }
    )


def sigma_outliers(
    df: DataFrame, cols: Sequence[str | tuple[str, str]], n_sigma: float = 5
) -> DataFrame:
    """Flag rows in the upper tail of any column. All limits are fitted on the unfiltered input."""
    return fit_sigma_limits(df, cols, n_sigma).flag(df)


def sigma_impact(df: DataFrame, cols: Sequence[str], n_sigma: float = 5) -> DataFrame:
    """Report each column's total and exclusive breach counts, and its moments before and after outlier removal."""
    moments = fit_moments(df, cols)
    limits = {
        name: None if m.sd_sample is None else m.mean + n_sigma * m.sd_sample
        for name, m in moments.items()
    }
    long_df = melt(
        df.withColumn("n_breached", UpperLimits(limits).n_breached()),
        cols,
        ["n_breached"],
    )
    is_breach = f"value > {value_at_position_sql(limits.values())}"
    inlier_value = "if(n_breached = 0, value, NULL)"
    impact_df = long_df.groupBy("position").agg(
        F.expr(f"count_if({is_breach})"),
        F.expr(f"count_if({is_breach} AND n_breached = 1)"),
        F.expr(f"avg({inlier_value})"),
        F.expr(f"stddev_samp({inlier_value})"),
    )
    impact_by_col = dict.fromkeys(cols, (0, 0, None, None)) | {
        cols[row[0]]: row[1:] for row in impact_df.collect()
    }
    rows = [
        (
            name,
            moments[name].mean,
            moments[name].sd_sample,
            limits[name],
            *impact_by_col[name],
        )
        for name in cols
    ]
    schema = (
        "column_name string, mean_before double, sd_before double, upper_limit double, "
        "n_breaches bigint, n_only bigint, mean_after double, sd_after double"
    )
    return small_table(df.sparkSession, rows, schema)


@dataclass(frozen=True, eq=False)
class ClusterScreen:
    """Cluster-based outlier detector: a scaler, scaled centroids, training cluster sizes and small-cluster flags."""

    scaler: Scaler
    centres: Centres
    sizes: np.ndarray
    is_small: np.ndarray

    def flag(self, df: DataFrame) -> DataFrame:
        """Add the nearest `centre_id`, its `cluster_size` and `outlier_multi`, all null if any feature is null.

        Cluster sizes are computed at fit time, so this needs no shuffle or join and supports streaming.
        """
        ids = self.centres.ids.tolist()
        features = self.centres.features
        labelled_df = apply_preserving_columns(
            df,
            features,
            lambda input_df: kmeans_assign(
                self.scaler.transform(input_df), self.centres
            ),
        )
        size, is_small = (
            map_int_values("centre_id", dict(zip(ids, values.tolist())))
            for values in (self.sizes, self.is_small)
        )
        return labelled_df.withColumns(
            {"cluster_size": size, "outlier_multi": is_small.cast("int")}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.centres.to_table(
            spark, cluster_size=self.sizes, is_small=self.is_small
        )

    @classmethod
    def from_table(cls, df: DataFrame, scaler: Scaler) -> "ClusterScreen":
        rows = sorted(collect_small(df, MAX_MODEL_ROWS, "clusters"))
        features = list(scaler.means)
        centres = Centres.of(
            features,
            [row.centre_id for row in rows],
            [[row[f] for f in features] for row in rows],
        )
        return cls(
            scaler,
            centres,
            *(
                np.array([row[name] for row in rows])
                for name in ("cluster_size", "is_small")
            ),
        )


class FittedScreen(NamedTuple):
    """Fitted detectors: `members` reproduces the training assignments; `means` scores any row by the cluster means."""

    members: ClusterScreen
    means: ClusterScreen


def fit_cluster_screen(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 70,
    max_size: int = 200,
    n_init: int = 50,
    max_share: Fraction | float = 1,
    max_iter: int = MAX_ITERATIONS,
    seed: int = 42,
    start: Centres | None = None,
    workspace: Workspace | None = None,
) -> FittedScreen:
    """Fit k-means on the standardised rows with no null features and identify the small clusters.

    A cluster is small if it has at most `max_size` rows and at most `max_share` of all clustered
    rows. If `start` provides initial centroids in standardised units, the fit is deterministic.
    In both cases, progress is checkpointed to `workspace`, if given, so an interrupted fit can resume.
    """
    complete_df = drop_null_rows(df, cols)
    scaler = standard_scale(complete_df, cols)
    if start is None:
        model = kmeans_fit(
            scaler.transform(complete_df), cols, k, n_init, max_iter, seed, workspace
        )
    else:
        model = kmeans_refine(
            scaler.transform(complete_df), start, max_iter, workspace=workspace
        )
    size_threshold = min(max_size, int(max_share * int(model.sizes.sum())))
    non_empty = model.occupied()
    return FittedScreen(
        ClusterScreen(
            scaler, model.centres, model.sizes, model.sizes <= size_threshold
        ),
        ClusterScreen(
            scaler, non_empty.means, non_empty.sizes, non_empty.sizes <= size_threshold
        ),
    )


def small_cluster_outliers(
    df: DataFrame, cols: Sequence[str], *args, **kwargs
) -> DataFrame:
    """Flag rows in small clusters. All arguments are forwarded to `fit_cluster_screen`."""
    return fit_cluster_screen(df, cols, *args, **kwargs).members.flag(df)


def filter_inliers(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Keep rows whose outlier flags are all 0. Rows with a null flag are unscored and are also dropped."""
    return df.filter(" AND ".join(f"{quoted(name)} = 0" for name in flag_cols))
