"""Graph algorithms over bigint node IDs that traverse paths of any length in a logarithmic number of iterations."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode

from ledgerloom.functions.numbers import or_zero
from ledgerloom.operators.forests import contract_edges
from ledgerloom.operators.skew import salted_group_facts, salted_join
from ledgerloom.runtime import pin, get_shared_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.folders import Folder

_PASSES_PER_TABLE = 8


def shared_value_components(
    df: DataFrame, node: str, shared_cols: Sequence[str], name: str
) -> DataFrame:
    """Connect nodes with equal values in ``shared_cols`` and map each to the minimum node of its component.

    The minimum node is returned in column ``name``; the minimum nodes themselves are omitted. Each node is linked only
    to the minimum node with the same value, so n nodes sharing a value produce n edges rather than all pairs.
    """
    nodes_df = df.select(col(node).alias("node"), *shared_cols)
    node_bounds_df = nodes_df.groupBy(*shared_cols).agg(
        F.min("node").alias("parent"), F.max("node").alias("highest")
    )
    shared_values_df = node_bounds_df.filter(col("parent") != col("highest"))
    edges_df = salted_group_facts(
        nodes_df, shared_values_df, shared_cols, ["node"]
    ).select("node", "parent")
    return connected_components(edges_df).toDF(node, name)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce undirected (``node``, ``parent``) edges to one edge from each node to its component's minimum node.

    Based on the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The small-star step is extended to all edges in a partition, which eliminates most iterations. It
    also leaves each node with at most one edge per partition, so the next shuffle by node has no hot key. That shuffle
    uses range partitioning because linked records tend to have nearby IDs.
    """
    iterations = count(1)
    forest_df = _checkpoint_iteration(_contract_edges(edges_df), next(iterations))
    while not _has_converged(forest_df):
        grandparents_df = forest_df.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        reparented_df = salted_join(
            forest_df, grandparents_df, ["parent"], ["node"], "left"
        ).select("node", coalesce("grandparent", "parent").alias("parent"))
        forest_df = _checkpoint_iteration(
            _contract_edges(reparented_df), next(iterations)
        )
    return forest_df


def _checkpoint_iteration(df: DataFrame, number: int) -> DataFrame:
    """Checkpoint an iteration's result, periodically writing it to a table to reset the plan statistics.

    A checkpoint retains its plan's size estimate, and every self-join squares that estimate. Without the reset,
    the planner ends up multiplying numbers with millions of digits after about twenty iterations.
    """
    if number % _PASSES_PER_TABLE:
        return pin(df)
    spark = df.sparkSession
    with Folder(spark, get_shared_folder(spark)).draft() as temp_dir:
        return pin(BatchLog(spark, temp_dir.uri).append(df))


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_within_partitions(df: DataFrame) -> DataFrame:
        # Sort for determinism: a retried task must produce the same chunks and edges as the original attempt.
        return df.sortWithinPartitions("node", "parent").mapInArrow(
            contract_edges, "node bigint, parent bigint"
        )

    return contract_within_partitions(
        contract_within_partitions(edges_df).repartitionByRange("node")
    )


def _has_converged(forest_df: DataFrame) -> bool:
    """Return whether the edges form disjoint stars, i.e. a node with a parent appears in no other edge."""
    endpoints_df = forest_df.select(
        posexplode(array("node", "parent")).alias("side", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        (F.min("side") == 0).alias("has_parent"), F.count("*").alias("edges")
    )
    return degrees_df.filter(col("has_parent") & (col("edges") > 1)).isEmpty()


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent``. The links must be acyclic.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, doubling the path length.
    """
    paths_df = links.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(False).alias("done"),
    )
    iterations = count(1)
    while not (pending_df := paths_df.filter(~col("done"))).isEmpty():
        ancestor_paths_df = paths_df.toDF(
            "root", "next_root", "next_depth", "next_done"
        )
        extended_df = salted_join(
            pending_df, ancestor_paths_df, ["root"], ["node"], "left"
        ).select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("depth") + or_zero("next_depth")).alias("depth"),
            coalesce("next_done", lit(True)).alias("done"),
        )
        paths_df = _checkpoint_iteration(
            paths_df.filter("done").unionByName(extended_df), next(iterations)
        )
    return paths_df.drop("done")
