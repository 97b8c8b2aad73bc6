"""Joins that handle skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortmill.functions.sql import map_int_values, quoted
from cohortmill.runtime import materialise, shuffle_partitions

BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan `df` to estimate its size and return whether it is small enough to broadcast."""
    non_numeric_cols = [
        f.name for f in df.schema if not isinstance(f.dataType, NumericType)
    ]
    size_exprs = [
        f"coalesce(octet_length(string({quoted(name)})), 0)"
        for name in non_numeric_cols
    ]
    row_bytes = " + ".join(
        [f"{ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L", *size_exprs]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0] <= max_bytes


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key, using null-safe equality.

    `lookup_df` is scanned first to estimate its size, so it should be cheap to read. If it is
    small, it is broadcast and `df` is not shuffled. Otherwise both sides are shuffled,
    and keys with more rows than an average partition are salted across several.
    Pass `keys_df` to detect skew on a cheaper DataFrame with the same keys as `df`.
    """
    if fits_broadcast(lookup_df, max_bytes):
        return _join(df, F.broadcast(lookup_df), keys, how)

    # Safe to broadcast: there are always fewer skewed keys than partitions.
    skewed_keys_df = F.broadcast(
        materialise(_find_skewed_keys(df if keys_df is None else keys_df, keys))
    )
    # Salting by input partition splits even identical rows, and keeps the salt stable across task retries.
    salted_df = _join(df, skewed_keys_df, keys, "left").withColumn(
        "_salt", F.expr("pmod(spark_partition_id(), coalesce(_splits, 1))")
    )
    salted_lookup_df = _join(lookup_df, skewed_keys_df, keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_splits, 1) - 1))")
    )
    return _join(
        salted_df.drop("_splits"),
        salted_lookup_df.drop("_splits"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def attach_labels(
    df: DataFrame, labels: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join separately stored labels to `df`. The key is unique on both sides, so there is no skew."""
    return align_blocks([df, labels], key, how)


def align_blocks(
    blocks: Sequence[DataFrame], key: str, how: str = "inner"
) -> DataFrame:
    """Join DataFrames on a unique key. Non-key column names must not overlap."""
    names = [name for block in blocks for name in block.columns if name != key]
    duplicate_cols = sorted({name for name in names if names.count(name) > 1})
    if duplicate_cols:
        raise ValueError(
            f"These columns occur in more than one block: {', '.join(duplicate_cols)}."
        )
    if how not in ("outer", "full"):
        return reduce(lambda left, right: left.join(right, key, how), blocks)
    # Each full join would reshuffle all earlier blocks; a union and aggregation needs only one shuffle.
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), blocks
    )
    return union_df.groupBy(key).agg(
        *(F.any_value(name, True).alias(name) for name in names)
    )


def map_to_segments(
    df: DataFrame, mapping: Mapping[int, int], cluster_col: str, name: str = "segment"
) -> DataFrame:
    """Map each row's cluster to its segment. Null or unmapped clusters get a null segment."""
    return df.withColumn(name, map_int_values(cluster_col, mapping).cast("int"))


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than an average partition, with their salt bucket count in `_splits`."""
    key_counts = materialise(df.groupBy(*keys).agg(F.count("*").alias("_size")))
    rows_per_partition = key_counts.agg(F.sum("_size")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    splits = F.ceil(F.col("_size") / rows_per_partition).cast("int")
    return key_counts.select(*keys, splits.alias("_splits")).filter("_splits > 1")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_right_{name}" for name in keys}
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())
