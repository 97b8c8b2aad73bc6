"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.frames import stored, with_group_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for a two-column edge list, labelling each component with its smallest node.

    Self-loops and edges with a null endpoint are ignored, so their nodes may be absent.
    The number of iterations is logarithmic in the component size, and no
    iteration collects a node's adjacency list.
    """
    # A checkpoint would keep Spark's size estimate, and each iteration's joins would multiply its number of digits.
    links = stored(_canonicalise_edges(edges))
    while not _are_stars(links):
        links = stored(_small_star(_large_star(links)))
    roots = links.select("low", "low").toDF("node", "component").distinct()
    return roots.union(links)


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.toDF("node", "other").union(links.select("low", "high"))


def _are_stars(links: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    nodes = (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrise_edges(links), ["node"], "other", least=F.min("other")
    )
    return _canonicalise_edges(
        neighbours.filter("other > node").select("other", F.least("node", "least"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_aggregates(
        links, ["high"], "low", least=F.min("low")
    )
    return _canonicalise_edges(
        smaller_neighbours.selectExpr("if(low = least, high, low)", "least")
    )
