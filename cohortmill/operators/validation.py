"""Metrics for clustering quality and agreement between clusterings.

These metrics are defined over all pairs of rows, but are computed from
per-cluster aggregates to avoid a pairwise join.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortmill.functions.sql import (
    column_list_sql,
    nested_literal,
    quoted,
    squared_distance,
)
from cohortmill.operators.columns import melt, column_name_at
from cohortmill.operators.counts import count_patterns
from cohortmill.operators.moments import moment_aggregates
from cohortmill.operators.profiles import cluster_spreads
from cohortmill.runtime import MAX_MODEL_ROWS, run_in_parallel, materialise, small_table


def silhouette(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Compute the mean silhouette score per cluster using squared Euclidean distance (Rousseeuw, 1987).

    Returns `(label, n_rows, silhouette, n_misplaced)`, where `n_misplaced` counts
    rows with a negative score. A row scores 0 if its cluster is a singleton or
    there is only one cluster.

    A row's mean squared distance to a cluster's members is computed as its
    squared distance to the centroid plus the cluster's variance.
    """
    points_df = materialise(df.select(label, *cols))
    cluster_stats_df = materialise(
        cluster_spreads(points_df, label, cols).withColumnRenamed(label, "label")
    )
    distance_sql = f"({squared_distance(cols, '_group.mean')} + _group.variance)"
    intra_distance_sql = (
        f"try_divide({distance_sql} * _group.n_rows, _group.n_rows - 1)"
    )
    same_cluster_sql = f"_group.label <=> {quoted(label)}"
    min_distance_exprs = {
        "_own": F.expr(
            f"least(_own, array_min(transform(_groups, _group -> if({same_cluster_sql}, {intra_distance_sql}, NULL))))"
        ),
        "_other": F.expr(
            f"least(_other, array_min(transform(_groups, _group -> if({same_cluster_sql}, NULL, {distance_sql}))))"
        ),
    }
    distances_df = points_df.withColumns(
        dict.fromkeys(min_distance_exprs, F.lit(None).cast("double"))
    )
    # Compare every row with every centroid. Cluster statistics are sent to all tasks as literals, one batch per pass.
    for batch_index, clusters in enumerate(
        batched(cluster_stats_df.toLocalIterator(), MAX_MODEL_ROWS)
    ):
        batch_literal = nested_literal(
            [cluster.asDict() for cluster in clusters],
            ArrayType(cluster_stats_df.schema),
        )
        previous_df = materialise(distances_df) if batch_index else distances_df
        distances_df = (
            previous_df.withColumn("_groups", batch_literal)
            .withColumns(min_distance_exprs)
            .drop("_groups")
        )
    score = F.expr("coalesce(try_divide(_other - _own, greatest(_own, _other)), 0)")
    return distances_df.groupBy(label).agg(
        F.count("*").alias("n_rows"),
        F.avg(score).alias("silhouette"),
        F.count_if(score < 0).alias("n_misplaced"),
    )


def agreement(df: DataFrame, truth: str, label: str) -> DataFrame:
    """Compute the adjusted Rand index and purity for two clusterings of the same rows.

    Returns one row: `(n_rows, n_truths, n_labels, adjusted_rand, purity)`.
    The adjusted Rand index (Hubert and Arabie, 1985) is 1 for identical clusterings
    and about 0 for independent ones. Purity is the fraction of rows that have the
    most frequent `truth` value for their label.
    """
    contingency_df = count_patterns(df, [truth, label], "n")

    def compute_totals(*group_cols: str) -> Row:
        group_counts_df = contingency_df.groupBy(*group_cols).agg(
            F.sum("n").alias("n"), F.max("n").alias("largest_cell")
        )
        return group_counts_df.agg(
            F.count("*").alias("n_groups"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.sum(_ordered_pairs("n")).alias("pairs"),
            F.sum("largest_cell").alias("in_largest_cells"),
        ).first()

    joint_totals, truth_totals, label_totals = run_in_parallel(
        df.sparkSession,
        partial(compute_totals, truth, label),
        partial(compute_totals, truth),
        partial(compute_totals, label),
    )
    n, adjusted_rand = joint_totals.n_rows, None
    if n > 1:
        expected_index = Fraction(
            int(truth_totals.pairs) * int(label_totals.pairs), n * (n - 1)
        )
        max_index = Fraction(int(truth_totals.pairs) + int(label_totals.pairs), 2)
        if max_index != expected_index:
            adjusted_rand = float(
                (int(joint_totals.pairs) - expected_index)
                / (max_index - expected_index)
            )
    row = (
        n,
        truth_totals.n_groups,
        label_totals.n_groups,
        adjusted_rand,
        label_totals.in_largest_cells / n if n else None,
    )
    schema = "n_rows bigint, n_truths bigint, n_labels bigint, adjusted_rand double, purity double"
    return small_table(df.sparkSession, [row], schema)


def explained_variance(
    df: DataFrame, labels: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Compute the fraction of each feature's variance explained by each label column.

    Returns `(labelling, feature, n_values, explained, lowest, highest)`.
    `explained` is the ratio of between-segment variance to total variance, and
    `lowest` and `highest` are the segments with the minimum and maximum means.
    All three are null for a constant feature. Null labels and values are skipped.
    All label columns are processed in a single pass.
    """
    label_exprs = {f"_label{index}": F.col(label) for index, label in enumerate(labels)}
    moments_df = (
        melt(df.withColumns(label_exprs), cols, list(label_exprs))
        .groupBy("position", *label_exprs)
        .agg(*moment_aggregates())
    )
    explode_labels_sql = (
        f"posexplode(array({column_list_sql(label_exprs)})) AS (labelling, segment)"
    )
    exploded_df = moments_df.selectExpr("*", explode_labels_sql).filter(
        "n > 0 AND segment IS NOT NULL"
    )

    def pooled_mean(*partition_cols: str) -> Column:
        """Return the count-weighted mean. Each window partition holds one row per combination of segments."""
        window = Window.partitionBy("labelling", "position", *partition_cols)
        return F.sum(F.expr("n * mean")).over(window) / F.sum("n").over(window)

    pooled_df = exploded_df.withColumns(
        {"overall_mean": pooled_mean(), "segment_mean": pooled_mean("segment")}
    )
    between_ss_sql = "sum(n * pow(segment_mean - overall_mean, 2))"
    total_ss_sql = "sum(squares + n * pow(mean - overall_mean, 2))"
    has_variance_sql = "sum(squares) > 0 OR min(mean) < max(mean)"
    summary_df = pooled_df.groupBy("labelling", "position").agg(
        F.sum("n").alias("n_values"),
        F.expr(
            f"if({has_variance_sql}, {between_ss_sql} / {total_ss_sql}, NULL) AS explained"
        ),
        F.expr(
            f"if({has_variance_sql}, min(struct(segment_mean, segment)).segment, NULL) AS lowest"
        ),
        F.expr(
            f"if({has_variance_sql}, min(struct(-segment_mean, segment)).segment, NULL) AS highest"
        ),
    )
    name_cols = column_name_at(labels, "labelling").alias("labelling"), column_name_at(
        cols
    ).alias("feature")
    return summary_df.select(*name_cols, "n_values", "explained", "lowest", "highest")


def crosstab(df: DataFrame, first: str, second: str, *extra_aggs: Column) -> DataFrame:
    """Compute `n_rows`, any extra aggregates and `lift` for each pair of overlapping segments.

    Lift is the ratio of the observed row count to the count expected if the
    segmentations were independent. Each window partition holds one row per
    segment of the other segmentation.
    """
    contingency_df = materialise(
        df.groupBy(first, second).agg(F.count("*").alias("n_rows"), *extra_aggs)
    )
    total_rows = F.sum(F.col("n_rows").cast("double"))
    first_marginal = total_rows.over(Window.partitionBy(first))
    second_marginal = total_rows.over(Window.partitionBy(second))
    return contingency_df.withColumn(
        "lift",
        F.col("n_rows")
        * contingency_df.agg(total_rows).scalar()
        / (first_marginal * second_marginal),
    )


def cohesion(df: DataFrame, baseline: str, refits: Sequence[str]) -> DataFrame:
    """Measure the stability of each `baseline` segment in each of the `refits` label columns.

    Returns `(segment, refit, n_rows, pairs_together, best_match, jaccard)`.
    `pairs_together` is the fraction of the segment's row pairs that also share a
    segment in the refit. `best_match` is the refit segment with the highest
    Jaccard similarity (Hennig, 2007).
    """
    explode_refits_sql = (
        f"posexplode(array({column_list_sql(refits)})) AS (refit, match)"
    )
    labels_df = df.selectExpr(f"{quoted(baseline)} AS segment", explode_refits_sql)
    contingency_df = (
        labels_df.groupBy("segment", "refit", "match")
        .agg(F.count("*").alias("n"))
        .repartition("refit")
    )
    overlaps_df = contingency_df.withColumns(
        {
            "size": F.sum("n").over(Window.partitionBy("refit", "segment")),
            "match_size": F.sum("n").over(Window.partitionBy("refit", "match")),
        }
    ).withColumn("overlap", F.expr("n / (size + match_size - n)"))
    return overlaps_df.groupBy("segment", "refit").agg(
        F.max("size").alias("n_rows"),
        F.expr(
            "coalesce(try_divide(sum(n * double(n - 1)), max(size * double(size - 1))), 1) AS pairs_together"
        ),
        F.expr("min(struct(-overlap, match)).match AS best_match"),
        F.max("overlap").alias("jaccard"),
    )


def _ordered_pairs(n: str) -> Column:
    """Return n * (n - 1) as a decimal, since it overflows a 64-bit integer at about three billion rows."""
    return F.expr(f"CAST({n} AS decimal(18, 0)) * CAST({n} - 1 AS decimal(18, 0))")
