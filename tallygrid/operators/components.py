"""Connected components of a graph given as a DataFrame of edges.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations grows
only with the logarithm of a component's size, so long chains are handled efficiently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallygrid.operators.skew import Lookup
from tallygrid.sources.workspace import written


def find_connected_components(edge_list: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node in its component."""
    edges = edge_list.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    edges = edges.filter("high != low")
    while True:
        edges = written(edges.distinct())
        min_neighbours = _build_min_neighbour_lookup(edges)
        if min_neighbours.rows.filter("links > 1").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(_large_star(edges, min_neighbours))


def _build_min_neighbour_lookup(edges: DataFrame) -> Lookup:
    """Map nodes with a smaller neighbour to their minimum neighbour (`least`) and degree (`links`).

    Once all these nodes have degree 1, every component is a star centred on its minimum node.
    """
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
    nodes = endpoints.groupBy(col("node").alias("low")).agg(
        F.min("smaller").alias("least"), count("*").alias("links")
    )
    return Lookup.of(nodes.filter("least IS NOT NULL"), "low")


def _large_star(edges: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = min_neighbours.join(edges, "left", spread_by=["high"])
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = Lookup.of(
        edges.groupBy("high").agg(F.min("low").alias("least")), "high"
    )
    joined = min_neighbours.join(edges, "inner", spread_by=["low"])
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")
