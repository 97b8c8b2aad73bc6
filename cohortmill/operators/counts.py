"""Value frequencies and group sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.sql import quoted
from cohortmill.operators.columns import melt, column_name_at
from cohortmill.operators.joins import lookup
from cohortmill.operators.ordering import with_row_id
from cohortmill.operators.sketches import Sketch, tree_aggregate_sketches
from cohortmill.runtime import materialise

# 2^14 registers give the distinct count a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def row_count(weight_col: str | None = None) -> Column:
    """Return an aggregate that counts rows, or sums `weight_col` if given."""
    return F.sum(weight_col) if weight_col else F.count("*")


def count_patterns(
    df: DataFrame, cols: Sequence[str], name: str = "n_rows"
) -> DataFrame:
    """Count rows per distinct combination of `cols` and materialise the result for reuse."""
    return materialise(df.groupBy(*cols).agg(F.count("*").alias(name)))


def with_group_size(df: DataFrame, label: str, name: str = "group_size") -> DataFrame:
    """Add a column with the size of each row's group. Null labels form one group.

    A window would shuffle each group to a single task. Aggregating first and joining
    the counts back keeps large groups distributed across partitions.
    """
    return lookup(df, count_patterns(df, [label], name), [label])


def most_frequent(df: DataFrame, group: str, col: str) -> DataFrame:
    """Return `(group, mode)` with each group's most frequent non-null value, breaking ties by smallest value."""
    counts = (
        df.filter(F.col(col).isNotNull())
        .groupBy(group, col)
        .agg(F.count("*").alias("_n"))
    )
    return counts.groupBy(group).agg(
        F.expr(f"min(struct(-_n, {quoted(col)} AS value)).value AS mode")
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return `(column_name, value, n_rows, share, value_rank)` for every distinct non-null value.

    Ranks start at 1, ordered by descending frequency, then ascending value. Ranking is
    range-partitioned, so it scales to columns where every value is distinct.
    """
    counts = count_patterns(melt(df, cols).dropna(), ["position", "value"])
    totals = counts.groupBy("position").agg(F.sum("n_rows").alias("total"))
    ranked = with_row_id(
        counts.withColumn("rarity", -F.col("n_rows")),
        ["rarity", "value"],
        "value_rank",
        ["position"],
        first=1,
    )
    # Safe to broadcast: one row per column, regardless of input size.
    return ranked.join(F.broadcast(totals), "position").select(
        column_name_at(cols).alias("column_name"),
        "value",
        "n_rows",
        F.expr("n_rows / total AS share"),
        "value_rank",
    )


def frequent_values(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Return `(value, n_rows, n_values, n_distinct)` for values in at least `min_share` of the non-null rows.

    Two fixed-size sketches are built in one pass and tree-aggregated, so raw values are never shuffled.
    `n_rows` never underestimates, and overestimates by less than a fifth of `min_share * n_values`.
    """
    value = quoted(col)
    # The frequent-items sketch has an error of at most 3.5 * n / max_items.
    max_items = round(20 / min_share)
    sketches = {
        "top": Sketch(
            f"approx_top_k_accumulate({value}, {max_items})",
            f"approx_top_k_combine({{}}, {max_items})",
        ),
        "n_values": Sketch("count(*)", "sum({})"),
        "seen": Sketch(
            f"hll_sketch_agg({value}, {DISTINCT_SKETCH_BITS})", "hll_union_agg({})"
        ),
    }
    estimates_df = tree_aggregate_sketches(
        df.filter(f"{value} IS NOT NULL"), [], sketches
    ).selectExpr(
        f"inline(approx_top_k_estimate(top, {round(2 / min_share)})) AS (value, n_rows)",
        "n_values",
        "hll_sketch_estimate(seen) AS n_distinct",
    )
    return estimates_df.filter(F.col("n_rows") / F.col("n_values") >= min_share)
