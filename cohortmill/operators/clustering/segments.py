"""Two-stage segmentation: k-means compresses the rows, and Ward's method groups the centroids."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.clustering.arithmetic import squared_norms
from cohortmill.operators.clustering.centres import Centres, kmeans_assign
from cohortmill.operators.clustering.kmeans import (
    MAX_ITERATIONS,
    KMeansModel,
    kmeans_fit,
)
from cohortmill.operators.clustering.ward import MergeTree, ward_tree
from cohortmill.operators.joins import map_to_segments
from cohortmill.operators.profiles import cluster_spreads
from cohortmill.runtime import small_table
from cohortmill.sources.workspace import Workspace


@dataclass(frozen=True, eq=False)
class Segments:
    """Cluster centres and their segment assignments."""

    centres: Centres
    of_centre: np.ndarray

    def label(self, df: DataFrame) -> DataFrame:
        """Add `centre_id` and `segment` columns, null where a feature is missing. Supports streaming DataFrames.

        Each row is assigned the segment of its nearest centre, even if another segment's mean is nearer.
        """
        segment_by_centre = dict(
            zip(self.centres.ids.tolist(), self.of_centre.tolist(), strict=True)
        )
        return map_to_segments(
            kmeans_assign(df, self.centres), segment_by_centre, "centre_id"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.centres.to_table(spark, segment=self.of_centre)


@dataclass(frozen=True, eq=False)
class TwoStageModel:
    """The non-empty k-means clusters and their segments, numbered from 0 by descending size."""

    clusters: KMeansModel
    of_cluster: np.ndarray

    @property
    def members(self) -> Segments:
        """Segments that reproduce the training assignments used to compute the model's cluster sizes and means."""
        return Segments(self.clusters.centres, self.of_cluster)

    @property
    def centroids(self) -> Segments:
        """Segments that label any row by the nearest cluster mean."""
        return Segments(self.clusters.means, self.of_cluster)

    def hierarchy(self, spark: SparkSession) -> DataFrame:
        return _build_merge_table(
            spark, ward_tree(self.clusters.means.points), self.clusters.sizes
        )


class _ClusterStats(NamedTuple):
    """Per-cluster row count, mean and variance (mean squared distance to the cluster mean)."""

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def sum_of_squares(self, mask: np.ndarray) -> float:
        """Return the sum of squared distances from the rows in the selected clusters to their pooled mean."""
        sizes, means = self.sizes[mask], self.means[mask]
        if not sizes.any():
            return 0.0
        squared_deviations = squared_norms(
            means - np.average(means, axis=0, weights=sizes / sizes.sum())
        )
        return float(sizes @ (self.variances[mask] + squared_deviations))


def two_stage_segments(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 100,
    n_segments: int = 3,
    n_init: int = 65,
    max_iter: int = MAX_ITERATIONS,
    seed: int = 42,
    workspace: Workspace | None = None,
) -> TwoStageModel:
    """Fit `k` clusters with random restarts and merge their means into `n_segments` segments.

    Pass a `workspace` to make the fit resumable.
    """
    return merge_clusters(
        kmeans_fit(df, cols, k, n_init, max_iter, seed, workspace), n_segments
    )


def merge_clusters(model: KMeansModel, n_segments: int) -> TwoStageModel:
    """Merge the means of the non-empty clusters into segments."""
    non_empty = model.occupied()
    return TwoStageModel(
        non_empty, merge_centres(non_empty.means, n_segments, non_empty.sizes).of_centre
    )


def merge_centres(
    centres: Centres, n_segments: int, sizes: np.ndarray | None = None
) -> Segments:
    """Merge centres into segments, numbered from 0 by smallest centre id.

    If cluster `sizes` are given, empty clusters are dropped and segments are numbered by descending size.
    """
    if sizes is None:
        return Segments(centres, ward_tree(centres.points).cut(n_segments))
    non_empty = centres.only(sizes > 0)
    labels = ward_tree(non_empty.points).cut(n_segments)
    largest_first = np.argsort(-np.bincount(labels, sizes[sizes > 0]), kind="stable")
    return Segments(non_empty, np.argsort(largest_first)[labels].astype(np.int32))


def segment_hierarchy(df: DataFrame, centres: Centres) -> DataFrame:
    """Return the linkage table for the centres' dendrogram, with centre and row counts for each merged node."""
    return _build_merge_table(
        df.sparkSession,
        ward_tree(centres.points),
        _compute_cluster_stats(df, centres).sizes,
    )


def compare_cuts(
    df: DataFrame, centres: Centres, segment_counts: Sequence[int]
) -> DataFrame:
    """Return sizes, within-segment sums of squares and explained variance for each number of segments.

    One pass computes every cluster's size, mean and variance. These are sufficient statistics
    for any grouping of the clusters, so additional cuts need no further passes.
    """
    stats = _compute_cluster_stats(df, centres)
    tree = ward_tree(centres.points)
    total_ss = stats.sum_of_squares(np.ones(len(centres), bool))
    rows = []
    for n_segments in (n for n in segment_counts if n <= len(centres)):
        segment_masks = [
            tree.cut(n_segments) == segment for segment in range(n_segments)
        ]
        within_ss = [stats.sum_of_squares(mask) for mask in segment_masks]
        explained_ratio = 1 - sum(within_ss) / total_ss if total_ss else None
        rows += [
            (
                n_segments,
                segment,
                int(mask.sum()),
                int(stats.sizes[mask].sum()),
                within_ss[segment],
                explained_ratio,
            )
            for segment, mask in enumerate(segment_masks)
        ]
    schema = "n_segments int, segment int, n_centres bigint, n_rows bigint, within_ss double, explained double"
    return small_table(df.sparkSession, rows, schema)


def _compute_cluster_stats(df: DataFrame, centres: Centres) -> _ClusterStats:
    stats = _ClusterStats(
        np.zeros(len(centres), np.int64),
        np.zeros_like(centres.points),
        np.zeros(len(centres)),
    )
    stats_df = cluster_spreads(
        kmeans_assign(df, centres), "centre_id", centres.features
    )
    for centre_id, size, mean, variance in stats_df.collect():
        if centre_id is not None:
            index = centres.ids.searchsorted(centre_id)
            stats.sizes[index], stats.means[index], stats.variances[index] = (
                size,
                mean,
                variance,
            )
    return stats


def _build_merge_table(
    spark: SparkSession, tree: MergeTree, sizes: np.ndarray
) -> DataFrame:
    rows = [
        (
            step,
            merge.left,
            merge.right,
            merge.height,
            len(merge.leaves),
            int(sizes[merge.leaves].sum()),
        )
        for step, merge in enumerate(tree.merges)
    ]
    schema = "step_no int, left_node int, right_node int, height double, n_centres bigint, n_rows bigint"
    return small_table(spark, rows, schema)
