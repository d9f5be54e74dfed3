"""Connected components using the alternating large-star/small-star algorithm.

The algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) never increases
the edge count and converges in a roughly logarithmic number of iterations, even for long chains.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.joins import lookup
from chandlery.scratch import materialize, materialize_with_cleanup


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each node of an edge list (`node`, `other`) to `root`, its component's smallest node.

    Root nodes have no row of their own in the result.
    """
    links = materialize(
        links.where("node != other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize_with_cleanup(
            links.sparkSession, partial(_contract_edges, links)
        )
    return links.withColumnRenamed("other", "root")


def _contract_edges(links: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(links)))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.unionByName(links.selectExpr("other AS node", "node AS other"))


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(
        F.least("node", F.min("other")).alias("hub")
    )
    return lookup(links, min_neighbours, ["node"])


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges = _with_min_neighbour(_symmetrize_edges(links))
    return (
        edges.where("other > node")
        .selectExpr("other AS node", "hub AS other")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = _with_min_neighbour(links)
    return edges.selectExpr(
        "IF(other = hub, node, other) AS node", "hub AS other"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbours = _symmetrize_edges(links).groupBy("node")
    is_inner = (F.count("*") > 1) & (F.min("other") < F.col("node"))
    return neighbours.agg(is_inner.alias("is_inner")).where("is_inner").isEmpty()
