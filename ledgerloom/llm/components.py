"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from the higher id, ``node``, to the lower id, ``parent``. Each step computes a minimum, which is partially
aggregated before the shuffle, and joins it back in a form that adaptive query execution can split on skew. No task
has to collect a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from ledgerloom.llm.scratch import Save
from ledgerloom.operators.joins import join_group_aggregates


def find_connected_components(edges: DataFrame, save: Save) -> DataFrame:
    """Return one edge from each ``node`` to the smallest node in its connected component.

    ``edges`` should be materialized and may contain duplicates. The smallest node of each component gets no edge.
    """
    while True:
        edges = save(_small_star(_large_star(edges)))
        if _has_converged(edges):
            return edges


def _min_neighbours(edges: DataFrame, key_name: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_name)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_group_aggregates(
        edges, _min_neighbours(edges, "parent"), ["parent"], "left"
    )
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them, replacing the original edges."""
    joined = join_group_aggregates(edges, _min_neighbours(edges, "node"), ["node"])
    node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("least").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
