"""Deduplicating a change feed to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.sql import column_list_sql, quoted
from cohortmill.operators.joins import fits_broadcast
from cohortmill.runtime import shuffle_partitions

# Deduplication requires a sort, so limit each task to roughly this many rows.
ROWS_PER_TASK = 200_000


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so partial aggregation
    limits even a heavily updated key to one shuffled row per task.
    `aggs` are computed over all rows for the key, and add or replace columns by name.
    """
    value_cols = [name for name in df.columns if name != key and name not in aggs]
    latest = F.expr(
        f"max_by(struct({column_list_sql(value_cols)}), struct({column_list_sql(order_by)})) AS _newest"
    )
    aggregated_df = df.groupBy(key).agg(
        latest, *(agg.alias(name) for name, agg in aggs.items())
    )
    return aggregated_df.selectExpr(quoted(key), "_newest.*", *map(quoted, aggs))


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    **aggs: Column,
) -> DataFrame:
    """Upsert `changes` into `target`, which has one row per non-null key, keeping the latest record.

    The upsert is idempotent and independent of how changes are batched or ordered.
    If the changed keys fit in a broadcast, unaffected rows are not shuffled. Otherwise the
    table is repartitioned according to its size before any sort. `aggs` must be safe to reapply
    to their own results, as `max` is.
    """
    changed_keys = changes.select(key).distinct()
    if not fits_broadcast(changed_keys):
        # Deduplicate the changes first, so at most two rows per key are repartitioned.
        latest_changes = latest_per_key(changes, key, order_by, **aggs).select(
            *target.columns
        )
        n_tasks = max(
            shuffle_partitions(target.sparkSession),
            1 + target.unionByName(changes).count() // ROWS_PER_TASK,
        )
        repartitioned_df = target.unionByName(latest_changes).repartition(n_tasks, key)
        return latest_per_key(repartitioned_df, key, order_by, **aggs).select(
            *target.columns
        )
    matched_df, unmatched_df = (
        target.join(F.broadcast(changed_keys), key, how)
        for how in ("left_semi", "left_anti")
    )
    merged_df = unmatched_df.unionByName(
        latest_per_key(matched_df.unionByName(changes), key, order_by, **aggs)
    )
    return merged_df.select(*target.columns)
