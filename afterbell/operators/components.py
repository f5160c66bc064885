"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains collapse in
a logarithmic number of steps, the number of edges never grows, and a node's neighbours are only
ever aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from afterbell.execution import materialize
from afterbell.operators.skew import salted_join


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return salted_join(
        edges, min_by_root, ["root"], spread_by=["node"], how="left"
    ).select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges.join(_min_neighbours(edges), "node").select(
        new_node.alias("node"), col("least").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "vertex")
    vertex_stats = endpoints.groupBy("vertex").agg(
        count("*").alias("edges"), bool_or(col("role") == "node").alias("has_root")
    )
    return vertex_stats.filter(col("has_root") & (col("edges") > 1)).isEmpty()


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum of its component.

    The roots themselves get no row.
    """
    cols = edge_list.columns
    edges = edge_list.select(greatest(*cols).alias("node"), least(*cols).alias("root"))
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges
