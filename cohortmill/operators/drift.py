"""Feature drift between new data and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.columns import melt, column_name_at


def drift_by(
    df: DataFrame, baseline: DataFrame, period: str, cols: Sequence[str]
) -> DataFrame:
    """Return `(period, feature, n_rows, mean_shift, sd_ratio, missing_shift)` relative to `baseline`.

    `mean_shift` is in population standard deviations of the baseline, and
    `missing_shift` is in percentage points. Undefined metrics are null.
    """

    def build_aggs(prefix: str) -> list[Column]:
        return [
            F.avg("value").alias(f"{prefix}mean"),
            F.stddev_pop("value").alias(f"{prefix}sd"),
            F.expr("100 * count_if(value IS NULL) / count(*)").alias(
                f"{prefix}missing"
            ),
        ]

    # Safe to broadcast: one row per column, regardless of input size.
    baseline_stats = F.broadcast(
        melt(baseline, cols).groupBy("position").agg(*build_aggs("base_"))
    )
    stats = (
        melt(df, cols, [period])
        .groupBy(period, "position")
        .agg(F.count("*").alias("n_rows"), *build_aggs(""))
    )
    return stats.join(baseline_stats, "position", "left").select(
        period,
        column_name_at(cols).alias("feature"),
        "n_rows",
        F.expr("try_divide(mean - base_mean, base_sd) AS mean_shift"),
        F.expr("try_divide(sd, base_sd) AS sd_ratio"),
        F.expr("missing - base_missing AS missing_shift"),
    )
