"""Shard assignment using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring. A row is assigned to the first node
clockwise from its key whose shard has capacity. Rows are assigned in ring order, so the loads of the arcs
between adjacent nodes determine the shard for every range of rows, and rows can be processed in parallel.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import sizes_to_offsets, to_struct_array
from cohortmill.llm.frames import column, stored
from cohortmill.llm.words import HASH_MULTIPLIER, mixed
from cohortmill.operators.ordering import with_running_totals

OUTPUT_COLUMNS = ("shard", "slot", "home_shard")
# Limits the number of per-arc loads, which are the only data collected to the driver.
MAX_RING_NODES = 1 << 22

_RING_ORDER = ("position", "content", "serial")


class Ring(NamedTuple):
    """A hash ring: virtual node positions in ascending order, and the shard that owns each node."""

    positions: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, shards: Sequence[int], virtual_nodes: int, seed: int) -> "Ring":
        """Build a ring in which each node's position depends only on its shard, its index and the seed."""
        node_shards = np.repeat(np.array(shards, np.uint64), virtual_nodes)
        node_ids = node_shards << 32 | np.tile(
            np.arange(virtual_nodes, dtype=np.uint64), len(shards)
        )
        positions = mixed(mixed(node_ids + HASH_MULTIPLIER) + seed % 2**64).view(
            np.int64
        )
        order = np.argsort(positions)
        return cls(positions[order], node_shards[order].astype(np.int32))

    def arc(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the next node clockwise. An index equal to the node count wraps to the first node."""
        return np.searchsorted(self.positions, positions)


class ShardRanges(NamedTuple):
    """Contiguous row ranges in ring order, with the cumulative weight before each range and its assigned shard."""

    starts: np.ndarray
    shards: np.ndarray

    def run(self, weight_before: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, weight_before, "right") - 1


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int],
    slack: float = 0.0,
    weight_col: str | None = None,
    virtual_nodes: int = 1024,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add `shard`, `slot` (contiguous 0-based index within the shard) and `home_shard` (shard ignoring load bounds).

    `shards` is the shard count, or the shard ids if some were retired. Total capacity is `1 + slack` times
    the load, split evenly, so without slack the row counts differ by at most one. With a `weight_col`,
    such as a size in bytes, a shard exceeds its capacity by less than the weight of one row.

    Adding or removing a shard moves that shard's share of the rows, plus a few per cent that overflow differently.
    Slack and more virtual nodes reduce this extra movement. Slots follow hash order, so each shard is well shuffled.

    Rows with the same key, including null, share a shard until it is full; a skewed key is never sent to a single
    task. Duplicate rows each get their own slot. Weights that are null or below 1 are treated as 1. The result is
    independent of input order and partitioning, and empty input produces empty output. All columns, including
    long texts, are shuffled once.
    """
    shard_ids = sorted(range(shards) if isinstance(shards, int) else set(shards))
    if (
        not shard_ids
        or shard_ids[0] < 0
        or slack < 0
        or not 0 < len(shard_ids) * virtual_nodes <= MAX_RING_NODES
    ):
        raise ValueError(
            f"A ring takes 1 to {MAX_RING_NODES} virtual nodes, and no negative shard id or slack."
        )
    ring = Ring.of(shard_ids, virtual_nodes, seed)
    row_struct = F.struct(
        *(column(name) for name in docs.drop(*OUTPUT_COLUMNS).columns)
    )
    weight = (
        F.greatest(column(weight_col).cast("bigint"), F.lit(1))
        if weight_col
        else F.lit(1)
    )
    # Break ties on the key by content hash, then by a unique id that is stable once the rows are materialised.
    sort_keys = [
        ring_position(key_col, seed),
        F.xxhash64(F.to_json(row_struct)),
        F.monotonically_increasing_id(),
    ]
    rows = stored(
        docs.select(row_struct, weight, F.lit(1), *sort_keys).toDF(
            "row", "weight", "one", *_RING_ORDER
        )
    )

    loads = _sum_by_bin(rows, ring.arc, "position", "weight", len(ring.positions) + 1)
    ranges = assign_loads_clockwise(
        ring, loads, compute_capacities(shard_ids, int(loads.sum()), slack)
    )
    ranked = with_running_totals(rows, _RING_ORDER, {"before": "weight", "rank": "one"})
    ranked = ranked.withColumns(
        {"before": F.col("before") - F.col("weight"), "rank": F.col("rank") - 1}
    )
    if weight_col:
        range_sizes = _sum_by_bin(
            ranked, ranges.run, "before", "one", len(ranges.starts)
        )
    else:
        range_sizes = np.diff(ranges.starts, append=loads.sum())
    shifts = (
        _slot_offsets(ranges.shards, range_sizes) - sizes_to_offsets(range_sizes)[:-1]
    )

    @F.arrow_udf("shard int, slot bigint, home_shard int")
    def compute_placement(
        position: pa.Array, weight_before: pa.Array, rank: pa.Array
    ) -> pa.Array:
        range_idx = ranges.run(weight_before.to_numpy())
        home_shard = ring.shards.take(ring.arc(position.to_numpy()), mode="wrap")
        return to_struct_array(
            shard=ranges.shards[range_idx],
            slot=rank.to_numpy() + shifts[range_idx],
            home_shard=home_shard,
        )

    return ranked.withColumn(
        "place", compute_placement("position", "before", "rank")
    ).select("row.*", "place.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(str(path), partitionBy="shard")


def ring_position(key_col: str, seed: int) -> Column:
    """Hash the key as a string, so that widening its type does not change shard assignments."""
    return F.xxhash64(F.lit(seed), column(key_col).cast("string"))


def compute_capacities(
    shards: Sequence[int], total_load: int, slack: float
) -> dict[int, int]:
    base_capacity, remainder = divmod(
        math.ceil(total_load * (1 + Fraction(str(slack)))), len(shards)
    )
    return {shard: base_capacity + (i < remainder) for i, shard in enumerate(shards)}


def assign_loads_clockwise(
    ring: Ring, loads: np.ndarray, capacities: dict[int, int]
) -> ShardRanges:
    """Assign each arc's load to its node's shard, passing any overflow to the next nodes clockwise."""
    node_shards = ring.shards.tolist()
    capacities = dict(capacities)
    starts, shards, offset, node = [], [], 0, 0
    for arc, load in enumerate(loads.tolist()):
        # Nodes skipped by an earlier arc are still full.
        node = max(node, arc)
        while load:
            shard = node_shards[node % len(node_shards)]
            if not capacities[shard]:
                node += 1
                continue
            allocated = min(load, capacities[shard])
            starts.append(offset)
            shards.append(shard)
            offset, load, capacities[shard] = (
                offset + allocated,
                load - allocated,
                capacities[shard] - allocated,
            )
    return ShardRanges(np.array(starts, np.int64), np.array(shards, np.int32))


def _sum_by_bin(
    df: DataFrame, bin_func: Callable, key_col: str, value_col: str, n_bins: int
) -> np.ndarray:
    @F.arrow_udf("bigint")
    def assign_bins(values: pa.Array) -> pa.Array:
        return pa.array(bin_func(values.to_numpy()))

    bins, sums = (
        df.select(assign_bins(key_col).alias("bin"), value_col)
        .groupBy("bin")
        .sum(value_col)
        .toArrow()
        .columns
    )
    totals = np.zeros(n_bins, np.int64)
    totals[bins.to_numpy()] = sums.to_numpy()
    return totals


def _slot_offsets(shards: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each range's first slot: the number of rows that earlier ranges assigned to the same shard."""
    order = np.argsort(shards, kind="stable")
    offsets = sizes_to_offsets(sizes[order])[:-1]
    slots = np.empty(len(sizes), np.int64)
    slots[order] = offsets - offsets[np.searchsorted(shards[order], shards[order])]
    return slots
