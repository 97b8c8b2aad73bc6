"""Exact and approximate quantiles.

Spark's `median` and `percentile` hold every distinct value of a column in
a single aggregation buffer. The exact operators in this module avoid that.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.sql import value_at_position_sql, number_array_sql
from cohortmill.operators.columns import melt, column_name_at
from cohortmill.operators.joins import lookup
from cohortmill.operators.ordering import with_running_totals
from cohortmill.operators.sketches import Sketch, tree_aggregate_sketches
from cohortmill.runtime import materialise

# A column's range is unknown on the first pass, so the initial histogram uses log-scale bins.
# They are narrow enough to give each integer up to 255 its own bin.
LOG_BIN_SQL = "signum(value) * ceil(256 * log1p(abs(value)))"
REFINEMENT_BINS = 4096
MAX_SKETCH_SIZE = 65_535


@dataclass(frozen=True)
class Quantiles:
    """A column's non-null count, min, max and requested quantiles."""

    n: int
    low: float
    high: float
    values: tuple[float, ...]


class _Bin(NamedTuple):
    """A histogram bin covering `n` values of a column, from `low` to `high` inclusive."""

    column: str
    low: float
    high: float
    n: int


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles, linearly interpolated at position (n - 1) * p. All-null columns are omitted.

    A histogram locates the bin containing each target rank, and later passes refine
    that bin until it holds one distinct value. Only per-bin aggregates are
    shuffled. Integer columns usually need one pass, and no column needs more than a few.
    """
    histograms = {
        bins[0].column: bins for bins in _histograms(melt(df, cols), cols, LOG_BIN_SQL)
    }
    counts = {name: sum(bin_.n for bin_ in bins) for name, bins in histograms.items()}
    positions = {
        name: [(n - 1) * p for p in probabilities] for name, n in counts.items()
    }
    # Map each (column, target rank) to the narrowest bin known to contain it and its rank within that bin.
    rank_locations = {
        (name, rank): _locate_rank(histograms[name], rank)
        for name, target_positions in positions.items()
        for position in target_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved_bins := list(
        {bin_ for bin_, _ in rank_locations.values() if bin_.low < bin_.high}
    ):
        refined_bins = dict(
            zip(unresolved_bins, _refine_bins(df, unresolved_bins), strict=True)
        )
        for key, (bin_, rank) in rank_locations.items():
            if bin_ in refined_bins:
                rank_locations[key] = _locate_rank(refined_bins[bin_], rank)

    def interpolate(name: str, position: float) -> float:
        lower, upper = (
            rank_locations[name, rank][0].low
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position - math.floor(position))

    return {
        name: Quantiles(
            counts[name],
            bins[0].low,
            bins[-1].high,
            tuple(interpolate(name, p) for p in positions[name]),
        )
        for name, bins in histograms.items()
    }


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> dict[str, list[float]]:
    """Estimate quantiles to within `rank_error * n` ranks in a single pass, using tree-aggregated sketches.

    A KLL sketch of size k has a rank error below 3 / k with 99% confidence. This uses four times the required size.
    """
    sketch_size = min(math.ceil(12 / rank_error), MAX_SKETCH_SIZE)
    kll = Sketch(
        f"kll_sketch_agg_double(double(value), {sketch_size})",
        f"kll_merge_agg_double({{}}, {sketch_size})",
    )
    sketches_df = tree_aggregate_sketches(
        melt(df, cols).dropna(), ["position"], {"kll": kll}
    )
    rows = sketches_df.selectExpr(
        "position",
        f"kll_sketch_get_quantile_double(kll, {number_array_sql(probabilities)})",
    ).collect()
    return {cols[position]: values for position, values in rows}


def approx_quartiles_by(
    df: DataFrame, group: str, cols: Sequence[str], rank_error: float
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles for each group and column with non-null values."""
    quartiles_sql = (
        f"percentile_approx(value, array(0.25, 0.5, 0.75), {math.ceil(1 / rank_error)})"
    )
    summary_df = (
        melt(df, cols, [group])
        .filter("value IS NOT NULL")
        .groupBy(group, "position")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *(F.expr(f"{quartiles_sql}[{i}] AS q{i + 1}") for i in range(3)),
            F.max("value").alias("max_value"),
        )
    )
    return summary_df.withColumn("position", column_name_at(cols)).withColumnRenamed(
        "position", "column_name"
    )


def median_by(df: DataFrame, group: str, col: str) -> DataFrame:
    """Return `(group, median)` with the exact median of each group that has non-null values.

    Rows are aggregated to value counts, which are ranked using range partitioning, so even a
    high-cardinality group is distributed across tasks.
    """
    values_df = df.select(group, F.col(col).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    counts_df = materialise(
        values_df.groupBy(group, "value").agg(F.count("*").alias("n"))
    )
    group_sizes_df = materialise(
        counts_df.groupBy(group).agg(F.sum("n").alias("total"))
    )
    ranked_df = with_running_totals(
        lookup(counts_df, group_sizes_df, [group]), ["value"], {"through": "n"}, [group]
    )
    middle_values_df = ranked_df.filter(
        "2 * through >= total AND 2 * (through - n) <= total"
    )
    return middle_values_df.groupBy(group).agg(F.avg("value").alias("median"))


def _histograms(
    long_df: DataFrame, cols: Sequence[str], bin_sql: str
) -> list[list[_Bin]]:
    """Return the sorted non-empty bins for each position with values. The bin count is bounded for any row count."""
    bins_df = (
        long_df.filter("value IS NOT NULL")
        .groupBy("position", F.expr(f"bigint({bin_sql})"))
        .agg(F.expr("double(min(value))"), F.expr("double(max(value))"), F.count("*"))
    )
    bins_by_position = defaultdict(list)
    for position, _, low, high, n in sorted(bins_df.collect()):
        bins_by_position[position].append(_Bin(cols[position], low, high, n))
    return list(bins_by_position.values())


def _refine_bins(df: DataFrame, bins: Sequence[_Bin]) -> list[list[_Bin]]:
    cols = [bin_.column for bin_ in bins]
    low = value_at_position_sql(bin_.low for bin_ in bins)
    high = value_at_position_sql(bin_.high for bin_ in bins)
    in_range_df = melt(df, cols).filter(f"value >= {low} AND value <= {high}")
    return _histograms(
        in_range_df,
        cols,
        f"floor((value - {low}) / ({high} - {low}) * {REFINEMENT_BINS})",
    )


def _locate_rank(bins: Sequence[_Bin], rank: int) -> tuple[_Bin, int]:
    for bin_ in bins:
        if rank < bin_.n:
            return bin_, rank
        rank -= bin_.n
    raise RuntimeError("The table changed while its quantiles were being computed.")
