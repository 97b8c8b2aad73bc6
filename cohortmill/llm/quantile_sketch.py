"""A mergeable quantile sketch with bounded relative error, stored as a DataFrame (DDSketch; Masson et al., 2019).

A sketch consists of the `(*keys, bucket, n)` rows for one key. Bucket widths grow geometrically, so
there are at most a few thousand buckets regardless of input size. Merging sums the counts,
which makes the result independent of partitioning and task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Values at or below this threshold are treated as 0.
MIN_INDEXABLE_VALUE = 1e-9

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, _GAMMA))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from a non-negative column, ignoring nulls."""
    value = F.col(value_col)
    bucket = F.when(
        value > MIN_INDEXABLE_VALUE, F.ceil(F.log(_GAMMA, value))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or a union of sketches from different datasets, into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles for each key, returning `(*keys, n, *quantiles)`.

    Quantile q is the smallest value such that at least a fraction q of the `n` values are at or below it.
    """

    def estimate_value(bucket: Column) -> Column:
        return F.when(
            bucket > _ZERO_BUCKET, 2 * F.pow(_GAMMA, bucket) / (_GAMMA + 1)
        ).otherwise(0.0)

    estimates = (
        estimate_value(F.col("buckets")[i]).alias(name)
        for i, name in enumerate(quantiles)
    )
    return quantile_buckets(sketches, keys, list(quantiles.values())).select(
        *keys, "n", *estimates
    )


def quantile_buckets(
    sketches: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Return `(*keys, n, buckets)`, where `buckets` contains the bucket index of each quantile."""
    key_window = Window.partitionBy(*keys)
    ranked = sketches.withColumns(
        {
            "rank": F.sum("n").over(key_window.orderBy("bucket")),
            "all": F.sum("n").over(key_window),
        }
    )
    buckets_sql = ", ".join(
        f"min(if(rank >= {quantile!r}D * `all`, bucket, NULL))"
        for quantile in quantiles
    )
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.expr(f"array({buckets_sql}) AS buckets")
    )
