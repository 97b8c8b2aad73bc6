"""Globally ordered row numbers and running totals, without shuffling all rows to a single partition."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cohortmill.functions.sql import column_list_sql, quoted, text
from cohortmill.runtime import shuffle_partitions

# Range boundaries round-trip through JSON, whose default formats truncate timestamps to milliseconds.
EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_row_id(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "row_no",
    group_by: Sequence[str] = (),
    first: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at `first`, in ascending `order_by` order."""
    numbered_df = with_running_totals(
        df.withColumn(id_col, F.lit(1)), order_by, {id_col: id_col}, group_by
    )
    return numbered_df.withColumn(id_col, F.expr(f"{quoted(id_col)} + {first - 1:d}"))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of integer columns within each group; `totals` maps output columns to input columns.

    A plain window would sort each group in a single task. Instead, a first pass over
    only the key and summed columns splits the ordered rows into equal-sized ranges and
    computes each range's offset from the preceding ranges. Each range is then
    a separate window partition, so a group of any size is distributed across
    tasks. Ranges are defined by their boundary keys, so a retried task gets the
    same rows. Rows with equal keys stay in one range, in unspecified order.
    """
    keys = [*group_by, *order_by]
    ranges = _compute_partition_ranges(df, keys, group_by, list(totals.values()))
    key_schema = StructType(
        [StructField(name, df.schema[name].dataType) for name in keys]
    )
    lower_bounds = _json_literal(
        f"[{','.join(row.first_key for row in ranges)}]", ArrayType(key_schema)
    )
    offsets = _json_literal(
        json.dumps(_partition_offsets(ranges, len(totals))),
        ArrayType(ArrayType(LongType())),
    )

    range_index = F.col("_range")
    indexed_df = df.withColumn(
        "_range", _find_range_index(lower_bounds, len(ranges), F.struct(*keys))
    )
    window = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The offset applies only to a range's first group, since no other group can start in an earlier range.
    is_first_group = F.lit(True)
    for name in group_by:
        is_first_group &= F.col(name).eqNullSafe(F.get(lower_bounds, range_index)[name])
    sum_exprs = {
        name: F.sum(input_col).over(window)
        + F.when(is_first_group, F.get(offsets, range_index)[i]).otherwise(0)
        for i, (name, input_col) in enumerate(totals.items())
    }
    return (
        indexed_df.repartitionById(max(len(ranges), 1), "_range")
        .withColumns(sum_exprs)
        .drop("_range")
    )


def _compute_partition_ranges(
    df: DataFrame, keys: Sequence[str], group_by: Sequence[str], sum_cols: Sequence[str]
) -> list:
    """Return one row per non-empty range partition: its first key, first and last groups, and the last group's sums."""
    sums_sql = ", ".join(f"sum({quoted(name)})" for name in sum_cols)
    group_sql = f"struct({column_list_sql(group_by) or text('all')})"
    return sorted(
        df.select(*dict.fromkeys([*keys, *sum_cols]))
        .repartitionByRange(shuffle_partitions(df.sparkSession), *keys)
        .withColumn("_range", F.spark_partition_id())
        .groupBy("_range", *group_by)
        .agg(
            F.expr(f"min(struct({column_list_sql(keys)})) AS first_key"),
            F.expr(f"array({sums_sql}) AS sums"),
        )
        .groupBy("_range")
        .agg(
            F.to_json(F.min("first_key"), EXACT_JSON).alias("first_key"),
            F.to_json(F.expr(f"min({group_sql})"), EXACT_JSON).alias("first_group"),
            F.to_json(F.expr(f"max({group_sql})"), EXACT_JSON).alias("last_group"),
            F.expr("max_by(sums, first_key) AS last_sums"),
        )
        .collect()
    )


def _partition_offsets(ranges: list, n_totals: int) -> list[list[int]]:
    zeros = [0] * n_totals
    offsets = []
    prev_group = None
    running_sums = zeros
    for row in ranges:
        offsets.append(running_sums if row.first_group == prev_group else zeros)
        prev_sums = running_sums if row.last_group == prev_group else zeros
        prev_group = row.last_group
        running_sums = [a + b for a, b in zip(prev_sums, row.last_sums)]
    return offsets


def _json_literal(json_text: str, data_type: ArrayType) -> Column:
    return F.from_json(F.lit(json_text), data_type, EXACT_JSON)


def _find_range_index(bounds: Column, n_bounds: int, key: Column) -> Column:
    """Binary search the ascending `bounds` for the index of the last bound less than or equal to `key`."""
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(n_bounds - 1, 1).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds, index + step) <= key, index + step
        ).otherwise(index),
    )
