"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter.
Each node only needs its minimum neighbour, a regular aggregate, so no task has to collect a whole component.
"""

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, null_safe_join
from casaflow.scratch import materialised, delete_materialised

_SYMMETRIC_EDGES_EXPR = (
    "inline(array(struct(node, other), struct(other AS node, node AS other)))"
)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return null_safe_join(
        edges, aggregate(edges, ["node"], hub="least(node, min(other))"), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(edges.selectExpr(_SYMMETRIC_EDGES_EXPR))
    return neighbours.filter("other > node").selectExpr("other AS node", "hub AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(other = hub, node, other) AS node", "hub AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = aggregate(
        edges.selectExpr(_SYMMETRIC_EDGES_EXPR),
        ["node"],
        unsettled="count(*) > 1 AND min(other) < node",
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node as `root`, given undirected (`node`, `other`) edges.

    Nodes may be of any orderable type. Root nodes have no output row of their own.
    """
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialised(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialised(_small_star(_large_star(edges)), "edges")
        delete_materialised(previous_edges)
    return edges.withColumnRenamed("other", "root")
