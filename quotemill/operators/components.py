"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import salted_join
from quotemill.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge table with its `component`, the minimum reachable node.

    Each step redirects edges to smaller nodes until every component is a star. The edge count never
    grows, and a long chain converges in a logarithmic number of steps. Self-loops are ignored.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    stars = checkpoint(directed_edges.filter("node != other").distinct())
    while not _is_star_forest(stars):
        stars = checkpoint(_small_star(checkpoint(_large_star(stars))))
    roots = stars.select("other", "other").toDF("node", "component").distinct()
    return stars.toDF("node", "component").union(roots)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    min_neighbours = _find_min_neighbours(_symmetrise_edges(edges)).withColumnRenamed(
        "node", "other"
    )
    return (
        salted_join(edges, min_neighbours, ["other"], "node")
        .select("node", F.col("lowest").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = salted_join(edges, _find_min_neighbours(edges), ["node"], "other")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    return node_stats.filter("lowest < node and degree > 1").isEmpty()
