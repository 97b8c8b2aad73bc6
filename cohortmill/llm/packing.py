"""Vector best-fit packing of pieces into training sequences (after Panigrahy et al., 2011)."""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.llm.frames import column
from cohortmill.operators.joins import lookup
from cohortmill.runtime import materialise

# A row whose duplicates would fill more than this fraction of a shard is spread across all shards to avoid skew.
SKEW_FRACTION = 1 / 16


@dataclass(frozen=True)
class PackingRules:
    """Per-sequence capacity limits and the heuristic for choosing a sequence.

    A piece consumes three resources: tokens (its length), documents (one) and attention
    (its squared length, which is its cost under a per-document attention mask).
    `max_attention` defaults to the cost of one full-length piece. `weights` applies to the
    resources in that order. `residual_norm` picks the sequence with the least remaining capacity
    after placement; `dot_product` picks the one with the highest usage, weighted by the piece's demand.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if self.choice not in ("residual_norm", "dot_product"):
            raise ValueError(f"Unknown choice: {self.choice}.")
        if self.capacity.min() < 1:
            raise ValueError("Every capacity must be positive.")

    @property
    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])


def pack_pieces(
    pieces: DataFrame,
    rules: PackingRules = PackingRules(),
    length_col: str = "length",
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Add `sequence_id` and the piece's `offset` in that sequence. Pieces are contiguous from offset 0.

    Pieces are hash-partitioned on the whole row into shards of about `shard_pieces` rows.
    Each shard has the same length distribution regardless of source skew, and is packed
    longest piece first. Rows duplicated often enough to skew a shard are partitioned by row
    position instead. Only then does the result depend on the input partitioning.

    Duplicate rows are separate pieces. A piece whose length is null, negative
    or over the capacity of an empty sequence gets null in both columns.
    """
    input_df = materialise(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(input_df.count() / shard_pieces))
    rows = input_df.select(
        F.struct("*").alias("row"),
        F.coalesce(column(length_col), F.lit(-1)).alias("length"),
    )
    rows = _with_shard(
        rows.withColumn("draw", F.xxhash64(F.to_json("row"))), n_shards, shard_pieces
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = pack_best_fit(ordered["length"].to_pylist(), rules)
        sequence_ids = pa.array(
            bins * n_shards + shard["shard"][0].as_py(), mask=bins < 0
        )
        return pa.table(
            [ordered["row"], sequence_ids, pa.array(offsets, mask=bins < 0)],
            schema.names,
        )

    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Rows are small but packing is CPU-heavy, so give each shard its own task regardless of its size in bytes.
    shards = rows.repartitionById(n_shards, "shard")
    return (
        shards.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Aggregate packed `tokenise_into_pieces` output into one row per sequence: `ids`, `documents` and `offsets`."""
    part = F.struct("offset", column(id_col).alias("id"), "ids")
    assigned = packed.filter("sequence_id IS NOT NULL")
    return (
        assigned.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
            "parts.id AS documents",
            "parts.offset AS offsets",
        )
    )


def pack_best_fit(
    lengths: list[int], rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their bins and offsets. Pieces that cannot be packed get bin -1."""
    capacity = rules.capacity
    max_length = min(rules.max_tokens, math.isqrt(capacity[2]))
    scale = np.array(rules.weights) / capacity.astype(float) ** 2
    residual = np.repeat(capacity[:, None], len(lengths), axis=1)
    bins = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    n_open = 0
    for i, length in enumerate(lengths):
        if not 0 <= length <= max_length:
            continue
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(residual[0, :n_open] >= length)
        if len(candidates):
            candidates = candidates[
                (residual[1, candidates] >= demand[1])
                & (residual[2, candidates] >= demand[2])
            ]
        if not len(candidates):
            best_bin, n_open = n_open, n_open + 1
        elif rules.choice == "residual_norm":
            best_bin = candidates[
                np.argmin(
                    scale
                    @ np.square(residual[:, candidates] - demand[:, None], dtype=float)
                )
            ]
        else:
            best_bin = candidates[
                np.argmax(
                    (scale * demand) @ (capacity[:, None] - residual[:, candidates])
                )
            ]
        bins[i], offsets[i] = best_bin, rules.max_tokens - residual[0, best_bin]
        residual[:, best_bin] -= demand
    return bins, offsets


def _with_shard(df: DataFrame, n_shards: int, shard_pieces: int) -> DataFrame:
    key_counts = df.groupBy("draw").agg(F.count("*").alias("repeats"))
    hot_keys = materialise(
        key_counts.filter(F.col("repeats") > max(1, SKEW_FRACTION * shard_pieces))
    )
    # The input is checkpointed, so row positions are stable across task retries.
    joined = lookup(
        df.withColumn("position", F.monotonically_increasing_id()), hot_keys, ["draw"]
    )
    shard_key = F.when(F.col("repeats").isNull(), F.col("draw")).otherwise(
        F.xxhash64("position")
    )
    return joined.select(
        *df.columns, F.pmod(shard_key, F.lit(n_shards)).cast("int").alias("shard")
    )
