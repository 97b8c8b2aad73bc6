"""Feature rows as weighted points, cached on the executors for repeated passes."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cohortmill.functions.sql import quoted
from cohortmill.operators.clustering.arithmetic import squared_norms
from cohortmill.operators.clustering.tiles import (
    MAX_TILED_FEATURES,
    tile_order,
    with_z_order,
)
from cohortmill.operators.columns import cast_columns, select_features
from cohortmill.runtime import (
    cached,
    freeze_worker_imports,
    coalesce_batches,
    materialise,
    reuse_worker_memory,
)

WEIGHT = "_weight"
# With more features than this, duplicate rows are rare and deduplicating would waste a shuffle.
MAX_DEDUP_FEATURES = 8
# Each k-means run makes dozens of NumPy calls per block, so call overhead would dominate with smaller blocks.
BLOCK_ROWS = 40_000
TILED_BLOCK_ROWS = 80_000
# Tiled points use one partition per core, adjusted to keep the rows per task within this range.
TILED_TASK_ROWS = (3000, 2_000_000)
# Each task gets about one Z-order range per CURVE_RANGE_ROWS tiled points, up to MAX_CURVE_RANGES ranges.
CURVE_RANGE_ROWS = 70_000
MAX_CURVE_RANGES = 8
# Maximum number of blocks per task when rebalancing untiled points.
BLOCKS_PER_TASK = 32
# Maximum number of partial results merged by any one task or by the driver.
FAN_IN = 64

# A block with `codes` is dictionary-encoded: `points` holds the distinct values and `codes` indexes into them.
BLOCK_SCHEMA = "group_no bigint, points binary, weights binary, codes binary"
RESULT_SCHEMA = StructType(
    [
        StructField("key", LongType()),
        StructField("width", LongType()),
        StructField("matrix", BinaryType()),
    ]
)


class Block(NamedTuple):
    """A batch of points from one group, with their weights (row counts) and any metadata added by `with_notes`."""

    group: int
    points: np.ndarray
    weights: np.ndarray
    notes: Sequence[pa.Buffer] = ()


KeyedMatrices = Iterable[tuple[int, np.ndarray]]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Points:
    """A table's features as cached, dense blocks.

    k-means reads the same points dozens of times. Packing them once means that
    a pass transfers a few large binary values to Python instead of converting every row.
    """

    def __init__(
        self,
        blocks: DataFrame,
        features: Sequence[str],
        n_partitions: int,
        is_tiled: bool,
    ):
        self.blocks = blocks
        self.features = tuple(features)
        self.n_partitions = n_partitions
        self.is_tiled = is_tiled
        self.spark = blocks.sparkSession

    def with_notes(self, metadata_fn: Callable[[Block], Iterable[bytes]]) -> "Points":
        """Return a cached copy with metadata rows before each block. The caller must unpersist its `blocks`.

        Each metadata entry gets its own row, as the JVM copies values that fit the CPU cache several times faster.
        """
        n_features = len(self.features)

        def annotate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reuse_worker_memory()
            for batch in batches:
                null_row = pa.RecordBatch.from_pylist([{}], batch.schema)
                for i, block in enumerate(_unpack_blocks([batch], n_features)):
                    yield from (
                        null_row.append_column("note", pa.array([entry]))
                        for entry in metadata_fn(block)
                    )
                    yield batch.slice(i, 1).append_column(
                        "note", pa.nulls(1, pa.binary())
                    )

        annotated_df = self.blocks.mapInArrow(
            annotate_partition, f"{BLOCK_SCHEMA}, note binary"
        )
        return Points(
            annotated_df.persist(), self.features, self.n_partitions, self.is_tiled
        )

    def transformed(self, transform: Callable[[Block], Block]) -> "Points":
        """Apply `transform` to each block and cache the result. The caller must unpersist its `blocks`."""
        n_features = len(self.features)

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_imports()
            reuse_worker_memory()
            return (
                _serialise_block(transform(block))
                for block in _unpack_blocks(batches, n_features)
            )

        blocks = self.blocks.mapInArrow(transform_partition, BLOCK_SCHEMA)
        return Points(
            blocks.persist(), self.features, self.n_partitions, is_tiled=False
        )

    def aggregate(
        self, map_fn: Callable[[Block], KeyedMatrices], merge_fn: MergeFn = np.add
    ) -> dict[int, np.ndarray]:
        """Map each block to small keyed matrices with `map_fn` and reduce them by key with `merge_fn`, in one pass.

        Each task merges its results locally, and the partial results are combined by tree reduction.
        """
        n_features = len(self.features)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_imports()
            reuse_worker_memory()
            results = (
                result
                for block in _unpack_blocks(batches, n_features)
                for result in map_fn(block)
            )
            return _to_batches(_merge_by_key(results, merge_fn))

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_batches(_merge_by_key(_from_batches(batches), merge_fn))

        partials_df = self.blocks.mapInArrow(aggregate_partition, RESULT_SCHEMA)
        n_partials = self.n_partitions
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            shuffled_df = partials_df.withColumn(
                "source", F.spark_partition_id()
            ).repartitionById(n_partials, "source")
            partials_df = shuffled_df.mapInArrow(merge_partition, RESULT_SCHEMA)
        return _merge_by_key(
            _from_batches(partials_df.toArrow().to_batches()), merge_fn
        )


def to_weighted_points(
    df: DataFrame, features: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `(*extra_cols, *features, WEIGHT)`, deduplicated and weighted by row count if there are few features.

    Bands, counts and percentages have low cardinality. Once every combination has occurred,
    additional rows do not slow down an iteration. Deduplication does not change the fit.
    """
    points_df = cast_columns(
        select_features(df, [*extra_cols, *features]), dict.fromkeys(features, "double")
    )
    if len(features) > MAX_DEDUP_FEATURES:
        return points_df.withColumn(WEIGHT, F.lit(1))
    return points_df.groupBy(*map(quoted, points_df.columns)).agg(
        F.count("*").alias(WEIGHT)
    )


@contextmanager
def cached_points(
    weighted: DataFrame, features: Sequence[str], group: str | None = None
) -> Iterator[Points]:
    """Pack and cache the output of `to_weighted_points` until the context exits. All features must be finite.

    `group` names an integer column whose groups are clustered separately. With few features, neighbouring
    points are co-located in tiles. Blocks lost to an executor failure are reloaded from a checkpoint.
    """
    df = weighted.selectExpr(
        f"bigint({quoted(group) if group else 0}) AS _group",
        f"double({WEIGHT}) AS {WEIGHT}",
        *map(quoted, features),
    )
    if is_tiled := len(features) <= MAX_TILED_FEATURES:
        packed_df = materialise(_pack_by_z_order(df, features))
    else:
        sorted_df = df.sortWithinPartitions("_group") if group else df
        packed_df = _rebalance_blocks(
            materialise(sorted_df.mapInArrow(_pack_blocks, BLOCK_SCHEMA))
        )
    n_partitions = packed_df.rdd.getNumPartitions()
    with cached(packed_df) as blocks:
        yield Points(blocks, features, n_partitions, is_tiled)


def _rebalance_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition the materialised blocks evenly across cores, since skew makes every pass wait for a straggler."""
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    indexed_df = blocks.withColumns(
        {"_source": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    partition_stats = sorted(
        indexed_df.groupBy("_source").agg(F.min("_id"), F.count("*")).collect()
    )
    counts = [count for *_, count in partition_stats]
    n_blocks = sum(counts)
    if math.ceil(len(counts) / n_cores) * max(counts, default=0) <= math.ceil(
        n_blocks / n_cores
    ):
        return blocks
    n_tasks = min(n_blocks, n_cores * math.ceil(n_blocks / (n_cores * BLOCKS_PER_TASK)))
    id_offsets = [0] * (partition_stats[-1][0] + 1)
    for (partition_id, first_id, _), start_index in zip(
        partition_stats, accumulate(counts, initial=0)
    ):
        id_offsets[partition_id] = start_index - first_id
    index_expr = (
        f"_id + array({', '.join(f'{offset}L' for offset in id_offsets)})[_source]"
    )
    assigned_df = indexed_df.withColumn(
        "_task", F.expr(f"int(({index_expr}) * {n_tasks} DIV {n_blocks})")
    )
    return materialise(
        assigned_df.repartitionById(n_tasks, "_task").select(*blocks.columns)
    )


def _pack_by_z_order(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Range-partition the points evenly by Z-order, breaking ties by feature values, and pack them into tiles.

    A sparse range costs several times as much as a dense one, so ranges are assigned to tasks round-robin.
    """
    df, (min_rows, max_rows) = materialise(df), TILED_TASK_ROWS
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_cores, n_rows // min_rows), 1 + n_rows // max_rows)
    sort_cols = ["_group", "_place", *map(quoted, features)]
    if n_tasks == 1 and n_rows <= TILED_BLOCK_ROWS:
        return (
            df.coalesce(1)
            .sortWithinPartitions("_group")
            .mapInArrow(_pack_tiles, BLOCK_SCHEMA)
        )
    ranges_per_task = min(
        math.ceil(n_rows / (n_tasks * CURVE_RANGE_ROWS)), MAX_CURVE_RANGES
    )
    partitioned_df = with_z_order(df, features, "_place").repartitionByRange(
        n_tasks * ranges_per_task, *sort_cols
    )
    blocks = (
        partitioned_df.sortWithinPartitions(*sort_cols)
        .drop("_place")
        .mapInArrow(_pack_tiles, BLOCK_SCHEMA)
    )
    if ranges_per_task == 1:
        return blocks
    return (
        blocks.withColumn("_task", F.spark_partition_id() % n_tasks)
        .repartitionById(n_tasks, "_task")
        .drop("_task")
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, BLOCK_ROWS):
        for group, points, weights, _ in _split_into_blocks(batch, BLOCK_ROWS):
            order = np.argsort(squared_norms(points), kind="stable")
            yield _serialise_block(Block(group, points[order], weights[order]))


def _pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, TILED_BLOCK_ROWS):
        for group, points, weights, _ in _split_into_blocks(batch, TILED_BLOCK_ROWS):
            order = tile_order(points)
            yield _serialise_block(Block(group, points[order], weights[order]))


def _split_into_blocks(batch: pa.RecordBatch, max_rows: int) -> Iterator[Block]:
    """Split `(group, weight, *features)` rows into single-group blocks of at most `max_rows` points."""
    groups, weights, *features = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    for name, values in zip(batch.schema.names[2:], features, strict=True):
        if not np.isfinite(values).all():
            raise ValueError(
                f"Cannot cluster on {name}: it has missing values. Fill or drop them first."
            )
    # Adding 0 normalises -0.0 to 0.0, so equal points have equal bytes.
    points = np.column_stack(features) + 0.0
    starts = np.union1d(
        np.arange(0, len(points), max_rows), np.flatnonzero(np.diff(groups)) + 1
    )
    for start, end in zip(starts, [*starts[1:], len(points)]):
        yield Block(int(groups[start]), points[start:end], weights[start:end])


def _serialise_block(block: Block) -> pa.RecordBatch:
    """Serialise a block, using dictionary encoding when it is smaller, since every pass copies the block to Python."""
    encoded = pa.array(block.points.ravel()).dictionary_encode()
    values = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(values)))
    if values.nbytes + codes.nbytes >= block.points.nbytes:
        values, codes = block.points, codes[:0]
    columns = [
        [block.group],
        [values.tobytes()],
        [block.weights.tobytes()],
        [codes.tobytes()],
    ]
    return pa.record_batch(columns, ["group_no", "points", "weights", "codes"])


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[Block]:
    metadata = []
    for batch in batches:
        for group, values, weights, codes, *metadata_fields in zip(
            *batch.columns, strict=True
        ):
            if not group.is_valid:
                metadata.append(metadata_fields[0].as_buffer())
                continue
            values = np.frombuffer(values.as_buffer())
            weights = np.frombuffer(weights.as_buffer())
            if bytes_per_code := codes.as_buffer().size // (n_features * len(weights)):
                values = values.take(
                    np.frombuffer(codes.as_buffer(), f"u{bytes_per_code}")
                )
            yield Block(
                group.as_py(), values.reshape(-1, n_features), weights, metadata
            )
            metadata = []


def _merge_by_key(results: KeyedMatrices, merge_fn: MergeFn) -> dict[int, np.ndarray]:
    merged = {}
    for key, matrix in results:
        merged[key] = merge_fn(merged[key], matrix) if key in merged else matrix
    return merged


def _to_batches(results: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if results:
        matrices = results.values()
        columns = [
            list(results),
            [matrix.shape[1] for matrix in matrices],
            [matrix.tobytes() for matrix in matrices],
        ]
        yield pa.record_batch(columns, ["key", "width", "matrix"])


def _from_batches(batches: Iterable[pa.RecordBatch]) -> KeyedMatrices:
    for batch in batches:
        for key, width, matrix in zip(
            *(batch[name].to_pylist() for name in RESULT_SCHEMA.names)
        ):
            yield key, np.frombuffer(matrix).reshape(-1, width)
