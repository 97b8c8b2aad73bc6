"""Tree aggregation of large sketches, to avoid merging them all in a single task."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of sketches a task merges per key.
FAN_IN = 64


class Sketch(NamedTuple):
    """SQL aggregates to build a sketch from rows (`fill`) and merge sketches (`merge`, with `{}` for the column)."""

    fill: str
    merge: str


def tree_aggregate_sketches(
    df: DataFrame, keys: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Return one row of sketches per key in `df`. A flat aggregate would send every partition's sketch to one task."""
    n_branches = df.rdd.getNumPartitions()
    level_df = df.withColumn("_branch", F.spark_partition_id())
    agg_exprs = [F.expr(sketch.fill).alias(name) for name, sketch in sketches.items()]
    # Group at the root level too, because Spark fails when merging frequent-items sketches over empty input.
    while True:
        n_branches = max(math.ceil(n_branches / FAN_IN), 1)
        level_df = level_df.groupBy(
            *keys, (F.col("_branch") % n_branches).alias("_branch")
        ).agg(*agg_exprs)
        if n_branches == 1:
            return level_df.drop("_branch")
        agg_exprs = [
            F.expr(sketch.merge.format(name)).alias(name)
            for name, sketch in sketches.items()
        ]
