"""Subtree sums for every node of a forest, using parallel tree contraction (Miller and Reif, 1985).

Each step rakes the leaves into their parents and then compresses chains by splicing out single-child nodes.
A node's `held` columns store its accumulated sums, and its `passed` columns those of its spliced-out ancestors.
The steps are then expanded in reverse order, computing each spliced node's total from its child's total.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.frames import column, stored

log = logging.getLogger(__name__)

_NODE_COLUMNS = ("node", "depth", "parent", "parent_depth")


def subtree_totals(
    nodes: DataFrame,
    values: Sequence[str],
    node_col: str = "node",
    parent_col: str = "parent",
    depth_col: str = "depth",
) -> DataFrame:
    """Return `(node_col, *values)`, with each integer column summed over the node and all its descendants.

    Expects one row per node, with each child's depth one greater than its parent's. A node whose parent is null
    or missing is a root, and null values count as 0. The number of steps is logarithmic in the size of
    the forest, regardless of its shape. Children are aggregated before being joined to their parent, so all
    joins are one-to-one, and even a node that is the parent of a third of the forest causes no task skew.
    """
    value_indices = range(len(values))
    depth = column(depth_col).cast("bigint")
    forest = nodes.select(
        *(
            value.alias(name)
            for value, name in zip(
                [column(node_col), depth, column(parent_col), depth - 1], _NODE_COLUMNS
            )
        ),
        *(
            F.coalesce(column(values[i]).cast("bigint"), F.lit(0)).alias(f"held{i}")
            for i in value_indices
        ),
        *(F.lit(0).cast("bigint").alias(f"passed{i}") for i in value_indices),
        F.lit(False).alias("is_leaf"),
    )
    steps = []
    while True:
        steps.append(stored(_mark_splices(_rake(forest, value_indices), len(steps))))
        n_internal, n_removed = (
            steps[-1]
            .selectExpr("count_if(NOT is_leaf)", "count_if(is_leaf OR is_spliced)")
            .first()
        )
        if not n_internal:
            break
        if not n_removed:
            raise ValueError("The parents form a cycle.")
        forest = _compress(steps[-1], value_indices)
    log.info("Contracted the forest in %d steps", len(steps))

    totals = _leaf_totals(steps.pop(), value_indices)
    for step in reversed(steps):
        totals = _expand(
            totals.union(_leaf_totals(step, value_indices)), step, value_indices
        )
    return totals.toDF(node_col, *values)


def _rake(forest: DataFrame, value_indices: range) -> DataFrame:
    """Remove leaves and add their sums to their parents. Set `child` for nodes with exactly one remaining child."""

    def sum_over_leaves(expr: str) -> str:
        return f"sum(if(is_leaf, {expr}, 0))"

    def get_only_child_value(expr: str) -> str:
        return f"if(count_if(NOT is_leaf) = 1, max(if(is_leaf, NULL, {expr})), NULL)"

    agg_exprs = [
        "count_if(NOT is_leaf) AS n_children",
        f"{get_only_child_value('node')} AS child",
        f"{get_only_child_value('depth')} AS child_depth",
        *(f"{get_only_child_value(f'passed{i}')} AS between{i}" for i in value_indices),
        *(
            f"{sum_over_leaves(f'held{i} + passed{i}')} AS raked{i}"
            for i in value_indices
        ),
    ]
    child_aggregates = (
        forest.groupBy("parent")
        .agg(*map(F.expr, agg_exprs))
        .withColumnRenamed("parent", "node")
    )
    internal_nodes = forest.filter("NOT is_leaf").join(child_aggregates, "node", "left")
    return internal_nodes.selectExpr(
        *_NODE_COLUMNS,
        *(f"held{i} + coalesce(raked{i}, 0) AS held{i}" for i in value_indices),
        *(f"{name}{i}" for name in ("passed", "between") for i in value_indices),
        "coalesce(n_children, 0) = 0 AS is_leaf",
        "child",
        "child_depth",
    )


def _mark_splices(forest: DataFrame, step: int) -> DataFrame:
    """Mark single-child nodes that rank below both their parent and child, so no two spliced nodes are adjacent.

    Ranking by the trailing zero bits of the depth selects every second node of a chain. A hash breaks ties.
    """
    node_rank, parent_rank, child_rank = (
        f"(bigint(bit_count(({depth_col} - 1) & ~{depth_col})) * {1 << 32} + hash({depth_col}, {step}))"
        for depth_col in ("depth", "parent_depth", "child_depth")
    )
    return forest.withColumn(
        "is_spliced",
        F.expr(f"({node_rank} < {parent_rank} AND {node_rank} < {child_rank}) IS TRUE"),
    )


def _compress(step: DataFrame, value_indices: range) -> DataFrame:
    """Remove each spliced node and attach its child to its parent."""
    parent_updates = step.filter("is_spliced").selectExpr(
        "child AS node",
        "struct(parent, parent_depth) AS above",
        *(f"held{i} + passed{i} AS skipped{i}" for i in value_indices),
    )
    remaining_nodes = step.filter("NOT is_spliced").join(parent_updates, "node", "left")
    return remaining_nodes.selectExpr(
        "node",
        "depth",
        *(
            f"if(above IS NULL, {name}, above.{name}) AS {name}"
            for name in ("parent", "parent_depth")
        ),
        *(f"held{i}" for i in value_indices),
        *(f"passed{i} + coalesce(skipped{i}, 0) AS passed{i}" for i in value_indices),
        "is_leaf",
    )


def _leaf_totals(step: DataFrame, value_indices: range) -> DataFrame:
    return step.filter("is_leaf").selectExpr(
        "node", *(f"held{i} AS total{i}" for i in value_indices)
    )


def _expand(totals: DataFrame, step: DataFrame, value_indices: range) -> DataFrame:
    """Add totals for the nodes spliced out in `step`. `totals` is read once, so the plan grows by only one join."""
    spliced_nodes = step.filter("is_spliced").selectExpr(
        "child AS node",
        "node AS restored",
        *(f"held{i} + between{i} AS more{i}" for i in value_indices),
    )
    existing_row = F.struct("node", *(f"total{i}" for i in value_indices))
    restored_row = F.expr(
        f"struct(restored AS node, {', '.join(f'total{i} + more{i} AS total{i}' for i in value_indices)})"
    )
    return (
        totals.join(spliced_nodes, "node", "left")
        .select(F.inline(F.array(existing_row, restored_row)))
        .filter("node IS NOT NULL")
    )
