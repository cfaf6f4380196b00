"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs
only per-node minima and lookup joins, so a high-degree node's edges are never collected in one task, and
the number of iterations grows logarithmically with the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges, grandparents, "parent", "left")
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    joined_df = lookup_join(edges, _min_parents(edges), "node")
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.min("is_parent").alias("is_root")
    )
    return degrees.filter("is_root = 0 AND links > 1").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, root) for every node connected to a smaller node by a path of any length.

    The root is the smallest node in the component. Roots themselves are not listed.
    """
    parent_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    parent_edges = materialize(parent_edges.filter("node != parent").distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "root")
