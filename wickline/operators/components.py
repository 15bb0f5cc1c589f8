"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame

from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate
from wickline.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node (``root``), given undirected ``node``-``other`` edges.

    Root nodes get no row of their own. Every step is an aggregation and a lookup join, so a node's neighbours are
    never collected in a single task, and long chains converge in a logarithmic number of iterations.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    current_edges = checkpoint(_deduplicate_edges(oriented_edges))
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(checkpoint(_large_star(current_edges))))
    return current_edges.withColumnRenamed("other", "root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != other").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    nodes = aggregate(
        _symmetrize_edges(edges),
        ["node"],
        degree="count(*)",
        has_parent="bool_or(other < node)",
    )
    return nodes.filter("has_parent AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(
        edges, ["node"], smallest="min(other)"
    ).withColumnRenamed("node", "other")
    joined = look_up(edges, min_neighbours, ["other"], spread_by="node")
    return _deduplicate_edges(
        joined.selectExpr("node", "coalesce(smallest, other) AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = look_up(
        edges,
        aggregate(edges, ["node"], smallest="min(other)"),
        ["node"],
        spread_by="other",
    )
    return _deduplicate_edges(
        joined.selectExpr(
            "IF(other = smallest, node, other) AS node", "smallest AS other"
        )
    )
