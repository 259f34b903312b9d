"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least

from tillworks.llm.frames import stored, with_group_aggregates


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each ``node`` with its ``component``, the smallest node reachable from it.

    Component roots, nulls and nodes with only self-loops are omitted. Each step needs only the minimum of a
    neighbourhood, so the edges of a high-degree node are never collected in a single task.
    """
    edges = stored(_orient_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger node ``a`` to its smaller node ``b``, dropping duplicates and self-loops."""
    return (
        edges.filter("a <> b")
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "a", "b", smallest=F.min(least("a", "b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_smallest_neighbour(_symmetrize_edges(edges))
        .filter("b > a")
        .select("b", "smallest")
        .toDF("a", "b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    new_edges = _with_smallest_neighbour(edges).select(
        explode(array("a", "b")), "smallest"
    )
    return _orient_edges(new_edges.toDF("a", "b"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("degree"), F.min("b").alias("smallest"))
    )
    return degrees.filter("degree > 1 AND smallest < a").isEmpty()
