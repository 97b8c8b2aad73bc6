"""Exact top-k search that uses segment statistics to prune whole cells first, then individual pairs.

Candidates are partitioned into cells by nearest pivot, and each cell is summarised by the bounding box of their
statistics. A first pass over one block of each query's own cell sets its pruning threshold (the `bar` column).
The query is then routed only to the cells whose score upper bound meets that threshold.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortmill.functions.sql import nested_literal
from cohortmill.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    row_indices,
    concat_ranges,
)
from cohortmill.llm.frames import column
from cohortmill.llm.segment_bounds import (
    OVERFLOW,
    Metric,
    Vectors,
    box_score_upper_bound,
    search_block,
    segment_statistics,
)
from cohortmill.operators.clustering.arithmetic import (
    find_nearest_centres,
    squared_norms,
)
from cohortmill.runtime import materialise

# Approximate number of vector components per task on each side (queries and candidates).
BLOCK_COMPONENTS = 1 << 21
# Pivots and cell bounding boxes are serialised with every task, so cap the size of each and the number of cells.
MAX_SUMMARY_COMPONENTS = 1 << 20
MAX_CELLS = 1024
# Rows sampled per pivot. Pivots only affect partitioning, never the result.
ROWS_PER_PIVOT = 8

_CELL_SEGMENT = 2


def create_search_accumulator(spark: SparkSession) -> Accumulator:
    """Create an `exact_top_k` accumulator for candidate `pairs` and those left after `level 1` and each finer level."""
    return spark.sparkContext.accumulator(Counter(), AddingAccumulatorParam(Counter()))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
    counter: Accumulator | None = None,
) -> DataFrame:
    """Return up to `k` best candidates per query as `(query_id, rank, id_col, score)`, breaking ties by smaller id.

    Each task compares one block of a cell's candidates with one block of the queries routed to that cell. Neither
    input is broadcast, so both can be of any size. The more clustered the vectors, the more block pairs are pruned;
    without clusters, all are compared. Integer vectors get exact integer scores, and the job fails on bigint overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded to the longest length, and cost as much to process.
    If either input is empty, the result is empty. Only `id_col` and `vector_col` are read.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(
            "k must be positive, and the metric inner_product or squared_distance."
        )
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "bigint" if is_integral else "double"
    query_df, candidate_df = (
        materialise(_get_valid_vectors(df, id_col, vector_col, element_type))
        for df in (queries, candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
        for df in (query_df, candidate_df)
    ]
    (n_queries, n_candidates), width = (n for n, _ in shapes), max(
        max_length for _, max_length in shapes
    )
    search = _TopKSearch(
        k,
        metric,
        exclude_self,
        element_type,
        width,
        max(1, block_components // width),
        counter,
    )

    query_df = query_df.withColumn("bar", F.lit(-math.inf))
    n_cells = min(
        math.ceil(n_candidates / search.block_rows),
        MAX_CELLS,
        MAX_SUMMARY_COMPONENTS // width,
    )
    if n_cells > 1:
        matches = search.by_cells(query_df, candidate_df, n_cells)
    else:
        matches = search.in_tiles(
            *(df.withColumn("cell", F.lit(0)) for df in (query_df, candidate_df)),
            [n_queries],
            [n_candidates],
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("merit"), "id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    score = F.col("merit") if metric == "inner_product" else 0 - F.col("merit")
    if is_integral:
        score = F.when(F.abs(score) < OVERFLOW, score).otherwise(
            F.raise_error("A score does not fit a bigint.")
        )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), score.alias("score")
    )


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    metric: Metric
    exclude_self: bool
    number: str
    width: int
    block_rows: int
    counter: Accumulator | None

    def by_cells(
        self, query_df: DataFrame, candidate_df: DataFrame, n_cells: int
    ) -> DataFrame:
        pivots = self._pivots(candidate_df, n_cells)
        assign_cell = self._per_vector(
            lambda statistics: pa.array(
                find_nearest_centres(statistics, pivots)[0], pa.int32()
            ),
            "int",
        )
        query_df, candidate_df = (
            materialise(df.withColumn("cell", assign_cell("vector")))
            for df in (query_df, candidate_df)
        )
        sizes = _cell_sizes(candidate_df, n_cells)

        first_blocks = candidate_df.filter(_block_index(self._n_blocks(sizes)) == 0)
        initial_matches = self.in_tiles(
            query_df,
            first_blocks,
            _cell_sizes(query_df, n_cells),
            np.minimum(sizes, self.block_rows),
        )
        threshold = F.when(F.count("*") == self.k, F.min("merit").cast("double"))
        with_thresholds = query_df.join(
            initial_matches.groupBy(F.col("query_id").alias("id")).agg(
                threshold.alias("reached")
            ),
            "id",
            "left",
        )
        with_thresholds = with_thresholds.select(
            "id", "vector", F.coalesce("reached", "bar").alias("bar")
        )

        boxes = self._boxes(candidate_df)
        nonempty_cells = np.flatnonzero(sizes).astype(np.int32)

        def find_candidate_cells(
            statistics: np.ndarray, thresholds: np.ndarray
        ) -> pa.Array:
            upper_bounds = np.column_stack(
                [
                    box_score_upper_bound(statistics, low, high, self.metric)
                    for low, high in boxes
                ]
            )
            query_indices, box_indices = np.nonzero(
                ~(upper_bounds < thresholds[:, None])
            )
            return to_list_array(
                nonempty_cells[box_indices],
                sizes_to_offsets(np.bincount(query_indices, minlength=len(thresholds))),
            )

        routed = materialise(
            with_thresholds.withColumn(
                "cells",
                self._per_vector(find_candidate_cells, "array<int>")("vector", "bar"),
            )
        )
        cell_queries = routed.select(
            "id", "vector", "bar", F.explode("cells").alias("cell")
        )
        return self.in_tiles(
            cell_queries, candidate_df, _cell_sizes(cell_queries, n_cells), sizes
        )

    def in_tiles(
        self,
        query_df: DataFrame,
        candidate_df: DataFrame,
        n_queries: np.ndarray,
        n_candidates: np.ndarray,
    ) -> DataFrame:
        """Compare every query block with every candidate block within each cell, using one tile per block pair."""
        query_blocks = self._n_blocks(n_queries)
        candidate_blocks = self._n_blocks(n_candidates)
        # Use spare cores by splitting the queries further, since pruning improves with more candidates per task.
        query_blocks *= max(
            1,
            query_df.sparkSession.sparkContext.defaultParallelism
            // max(1, query_blocks @ candidate_blocks),
        )
        tile_offsets = sizes_to_offsets(query_blocks * candidate_blocks)

        def explode_block_indices(n_blocks: np.ndarray) -> Column:
            return F.explode(
                F.when(
                    _lookup_by_cell(n_blocks) > 0,
                    F.sequence(F.lit(0), _lookup_by_cell(n_blocks) - 1),
                )
            )

        def assign_tiles(
            df: DataFrame, query_part: Column, row_part: Column
        ) -> DataFrame:
            tile = (
                _lookup_by_cell(tile_offsets)
                + F.col("query_part") * _lookup_by_cell(candidate_blocks)
                + F.col("row_part")
            )
            with_blocks = df.withColumns(
                {"query_part": query_part, "row_part": row_part}
            )
            return with_blocks.select(
                tile.cast("int").alias("tile"), "bar", "id", "vector"
            )

        tiled_df = assign_tiles(
            query_df,
            _block_index(query_blocks),
            explode_block_indices(candidate_blocks),
        ).union(
            assign_tiles(
                candidate_df.withColumn("bar", F.lit(None)),
                explode_block_indices(query_blocks),
                _block_index(candidate_blocks),
            )
        )
        by_tile = tiled_df.repartitionById(
            max(1, int(tile_offsets[-1])), "tile"
        ).groupBy("tile")
        return by_tile.applyInArrow(
            lambda tile: self._search(tile),
            f"query_id bigint, id bigint, merit {self.number}",
        )

    def _search(self, tile: pa.Table) -> pa.Table:
        """Search one tile. Rows with a non-null `bar` are queries, and the rest are candidates."""
        tile, pair_counts = tile.sort_by("id"), Counter()
        ids = tile["id"].to_numpy()
        vectors = _to_matrix(tile["vector"].combine_chunks(), self.width)
        is_query = tile["bar"].is_valid().to_numpy()
        sides = (Vectors.of(ids[mask], vectors[mask]) for mask in (is_query, ~is_query))
        matches = search_block(
            *sides,
            self.k,
            self.metric,
            self.exclude_self,
            tile["bar"].drop_null().to_numpy(),
            pair_counts,
        )
        if self.counter is not None:
            self.counter.add(pair_counts)
        return pa.table(list(matches), ["query_id", "id", "merit"])

    def _pivots(self, candidate_df: DataFrame, n_cells: int) -> np.ndarray:
        """Select pivots from a sample of the candidates by farthest-first traversal."""
        sample = (
            candidate_df.orderBy(F.xxhash64("id"), "id")
            .limit(ROWS_PER_PIVOT * n_cells)
            .toArrow()
        )
        statistics = self._statistics(sample["vector"].combine_chunks())
        min_distances = np.full(len(statistics), np.inf)
        pivot_indices = []
        for _ in range(n_cells):
            pivot_indices.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances, squared_norms(statistics - statistics[pivot_indices[-1]])
            )
        return statistics[pivot_indices]

    def _boxes(self, candidate_df: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the bounding box (minimum and maximum statistics) of each non-empty cell."""

        def matrix_to_lists(statistics: np.ndarray) -> pa.Array:
            return to_list_array(
                statistics.ravel(), statistics.shape[1] * np.arange(len(statistics) + 1)
            )

        statistics_df = candidate_df.select(
            "cell",
            self._per_vector(matrix_to_lists, "array<double>")("vector").alias(
                "statistics"
            ),
        )
        grouped = statistics_df.select("cell", F.posexplode("statistics")).groupBy(
            "cell", "pos"
        )
        table = grouped.agg(
            F.min("col").alias("low"), F.max("col").alias("high")
        ).toArrow()
        table = table.sort_by([("cell", "ascending"), ("pos", "ascending")])
        n_nonempty = len(table["cell"].unique())
        return list(
            zip(
                *(
                    table[name].to_numpy().reshape(n_nonempty, -1)
                    for name in ("low", "high")
                )
            )
        )

    def _per_vector(
        self, function: Callable[..., pa.Array], result_type: str
    ) -> Callable[..., Column]:
        """Build an Arrow UDF that applies `function` to vector statistics and any extra numeric columns, in blocks."""

        def compute(*columns: pa.Array) -> pa.Array:
            starts = range(0, len(columns[0]), self.block_rows)
            blocks = (
                [array.slice(start, self.block_rows) for array in columns]
                for start in starts
            )
            results = [
                function(
                    self._statistics(vectors), *(array.to_numpy() for array in rest)
                )
                for vectors, *rest in blocks
            ]
            return pa.concat_arrays(results)

        return F.arrow_udf(compute, result_type).asNondeterministic()

    def _statistics(self, vectors: pa.Array) -> np.ndarray:
        return segment_statistics(
            _to_matrix(vectors, self.width).astype(float), _CELL_SEGMENT
        )

    def _n_blocks(self, sizes: np.ndarray) -> np.ndarray:
        return -(-np.asarray(sizes) // self.block_rows)


def _get_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("bigint"), column(vector_col).cast(f"array<{element_type}>")
    ).toDF("id", "vector")
    valid_df = vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _cell_sizes(df: DataFrame, n_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(n_cells)])


def _lookup_by_cell(values: np.ndarray) -> Column:
    return nested_literal(values.tolist(), "array<int>")[F.col("cell")]


def _block_index(n_blocks: np.ndarray) -> Column:
    return F.pmod(F.xxhash64("id"), _lookup_by_cell(n_blocks))


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[row_indices(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = values
    return matrix
