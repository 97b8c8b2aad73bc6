"""Statistics for box plots, histograms and density curves."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.sql import value_at_position_sql, number
from cohortmill.operators.columns import melt, column_name_at
from cohortmill.operators.moments import column_moments
from cohortmill.operators.quantiles import Quantiles, exact_quantiles
from cohortmill.runtime import small_table

MAX_BINS = 50
# The density grid extends this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN = 3
# Beyond this many bandwidths the normal density underflows to 0 in double precision.
KERNEL_REACH = 39
NEGLIGIBLE_DENSITY = 1e-12

BOX_SCHEMA = (
    "column_name string, n_values bigint, q1 double, q2 double, q3 double, "
    "whisker_low double, whisker_high double, n_below bigint, n_above bigint"
)
HISTOGRAM_SCHEMA = "column_name string, bin_no int, bin_low double, bin_high double, n_values bigint, density double"
DENSITY_SCHEMA = (
    "column_name string, point_no int, grid_x double, density double, bandwidth double"
)


def box_stats(df: DataFrame, whis: Mapping[str, float]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each column with non-null values.

    A whisker ends at the furthest value within `whis[column]` interquartile
    ranges of the box, and never inside the box.
    """
    boxes = exact_quantiles(df, list(whis), [0.25, 0.5, 0.75])
    if not boxes:
        return small_table(df.sparkSession, [], BOX_SCHEMA)
    cols = list(boxes)
    q1, q2, q3 = (
        value_at_position_sql(box.values[i] for box in boxes.values()) for i in range(3)
    )
    margins = [
        whis[name] * (box.values[2] - box.values[0]) for name, box in boxes.items()
    ]
    low_fence = value_at_position_sql(
        box.values[0] - margin for box, margin in zip(boxes.values(), margins)
    )
    high_fence = value_at_position_sql(
        box.values[2] + margin for box, margin in zip(boxes.values(), margins)
    )
    # No value lies between a whisker and its fence, so counting outliers against the fences avoids a second pass.
    agg_exprs = [
        "count(value) AS n_values",
        f"{q1} AS q1",
        f"{q2} AS q2",
        f"{q3} AS q3",
        f"least(min(if(value >= {low_fence}, value, NULL)), {q1}) AS whisker_low",
        f"greatest(max(if(value <= {high_fence}, value, NULL)), {q3}) AS whisker_high",
        f"count_if(value < {low_fence}) AS n_below",
        f"count_if(value > {high_fence}) AS n_above",
    ]
    summary = melt(df, cols).groupBy("position").agg(*map(F.expr, agg_exprs))
    return summary.select(
        column_name_at(cols).alias("column_name"), *summary.columns[1:]
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int | None = None) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    The bin count defaults to the Freedman-Diaconis rule. The last bin includes
    its upper edge. A constant column has one bin with a null density.
    """
    quantiles = exact_quantiles(df, cols, [] if bins else [0.25, 0.75])
    if not quantiles:
        return small_table(df.sparkSession, [], HISTOGRAM_SCHEMA)
    n_bins = [
        1 if stats.low == stats.high else bins or _bin_count(stats)
        for stats in quantiles.values()
    ]
    low = value_at_position_sql(stats.low for stats in quantiles.values())
    extent = value_at_position_sql(
        stats.high - stats.low or 1 for stats in quantiles.values()
    )
    count = value_at_position_sql(n_bins)
    bin_no = F.expr(
        f"int(least(floor((value - {low}) * {count} / {extent}), {count} - 1))"
    )
    frequencies_df = (
        melt(df, list(quantiles)).dropna().groupBy("position", bin_no).count()
    )
    frequencies = {(position, i): n for position, i, n in frequencies_df.collect()}

    rows = []
    for position, ((name, stats), b) in enumerate(zip(quantiles.items(), n_bins)):
        span = stats.high - stats.low
        for i in range(b):
            n = frequencies.get((position, i), 0)
            density = n / stats.n / (span / b) if span else None
            rows.append(
                (
                    name,
                    i,
                    stats.low + i * span / b,
                    stats.low + (i + 1) * span / b,
                    n,
                    density,
                )
            )
    return small_table(df.sparkSession, rows, HISTOGRAM_SCHEMA)


def density_curve(df: DataFrame, cols: Sequence[str], grid: int = 200) -> DataFrame:
    """Estimate the Gaussian kernel density of each non-constant column at `grid` points, using Scott's bandwidth.

    Rows are first counted by value, and each distinct value then contributes to the
    grid points within `KERNEL_REACH` bandwidths. No binning or sampling is used.
    """
    moments = [
        row
        for row in column_moments(df, cols).collect()
        if row.min_value != row.max_value
    ]
    if not moments:
        return small_table(df.sparkSession, [], DENSITY_SCHEMA)
    cols = [row.column_name for row in moments]
    bandwidths = [row.sd_sample * row.n_values**-0.2 for row in moments]
    starts = [row.min_value - GRID_MARGIN * h for row, h in zip(moments, bandwidths)]
    ends = [row.max_value + GRID_MARGIN * h for row, h in zip(moments, bandwidths)]
    scales = [
        row.n_values * h * math.sqrt(2 * math.pi) for row, h in zip(moments, bandwidths)
    ]
    steps = [(end - start) / (grid - 1) for start, end in zip(starts, ends)]
    bandwidth, start, step, scale = (
        value_at_position_sql(values) for values in (bandwidths, starts, steps, scales)
    )

    grid_x = f"({start} + point_no * {step})"
    first = f"int(greatest(floor((value - {KERNEL_REACH} * {bandwidth} - {start}) / {step}), 0))"
    last = f"int(least(ceil((value + {KERNEL_REACH} * {bandwidth} - {start}) / {step}), {grid - 1}))"
    contributions = (
        melt(df, cols)
        .dropna()
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
        .selectExpr("*", f"explode(sequence({first}, {last})) AS point_no")
        .selectExpr(
            "position", "point_no", "n", f"({grid_x} - value) / {bandwidth} AS z"
        )
        .selectExpr("position", "point_no", "n * exp(-z * z / 2) AS mass")
    )
    zero_grid_df = df.sparkSession.range(len(cols) * grid).selectExpr(
        f"int(id DIV {grid})", f"int(id % {grid})", "0D"
    )
    density = f"sum(mass) / {scale}"
    return (
        contributions.union(zero_grid_df)
        .groupBy("position", "point_no")
        .agg(
            F.expr(
                f"if({density} < {number(NEGLIGIBLE_DENSITY)}, 0, {density}) AS density"
            )
        )
        .select(
            column_name_at(cols).alias("column_name"),
            "point_no",
            F.expr(f"{grid_x} AS grid_x"),
            "density",
            F.expr(f"{bandwidth} AS bandwidth"),
        )
    )


def _bin_count(stats: Quantiles) -> int:
    q1, q3 = stats.values
    if q1 == q3:
        return min(math.isqrt(stats.n), MAX_BINS)
    return math.ceil(
        min((stats.high - stats.low) / (2 * (q3 - q1) / stats.n ** (1 / 3)), MAX_BINS)
    )
