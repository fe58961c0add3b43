"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with distributed leaves.

The top of the tree is fitted on a bounded sample and broadcast, and every row is assigned to a leaf. Executors then fit
subtrees for oversized leaves. Leaves are concatenated and partitioned into equal-sized *shards*, so small leaves share
a task and a skewed leaf is split across many. Each query traverses the tree in best-bin-first order and is routed once
to each shard that holds a leaf it visits.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from ledgerloom.llm.corpus import deterministic_uniform
from ledgerloom.llm.cosines import (
    EMPTY_PAIRS,
    PAIR_SCHEMA,
    to_scaled_matrix,
    top_k_pairs,
    find_nearest_pairs,
)
from ledgerloom.llm.kmeans_tree import Tree, fit_tree
from ledgerloom.llm.samples import sample_keys
from ledgerloom.llm.words import sizes_to_offsets
from ledgerloom.operators.joins import broadcast_if_small, top_n_per_key, union_all
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import pin

_ROWS_AT_ONCE = 4_096
_LEAST_SAMPLE_PER_LEAF = 8
# A leaf gets a subtree once it exceeds its target size by this factor. Each round can split it thousands of ways.
_OVERGROWTH = 4
_GROWING_ROUNDS = 4
_SUBTREES = "leaf int, centroids array<double>, first_child array<bigint>, end_child array<bigint>"
_VISITS = "query_id bigint, embedding array<double>, shard bigint, leaves array<int>"


class VectorIndex(NamedTuple):
    """A k-means tree, its rows (``vec_id``, ``embedding``, ``leaf``), and the row offsets of its concatenated leaves."""

    tree: Tree
    rows: DataFrame
    leaf_bounds: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimension of the indexed vectors."""
        return self.tree.centroids.shape[1]

    def rows_in(self, leaves: np.ndarray) -> DataFrame:
        """Return the rows in ``leaves`` with their leaf's ``start`` and ``size``.

        The broadcast lookup table is smaller than the tree.
        """
        extents = {
            "leaf": leaves,
            "start": self.leaf_bounds[leaves],
            "size": np.diff(self.leaf_bounds)[leaves],
        }
        lookup = self.rows.sparkSession.createDataFrame(
            pa.table(extents), "leaf int, start bigint, size bigint"
        )
        return self.rows.join(broadcast(lookup), "leaf")


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall against brute force on sampled queries."""

    visits: int
    recall: float


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int, recall: float = 0.95
) -> DataFrame:
    """Index, calibrate and ``search`` each dimension separately, since cosine similarity needs equal-length vectors."""

    def search_dimension(length: int) -> DataFrame:
        index = build_index(_filter_by_dimension(vectors, length))
        return search(
            index, queries, count, calibrate(index, queries, count, recall).visits
        )

    return union_all(map(search_dimension, _count_by_dimension(queries) or [0]))


def build_index(
    vectors: DataFrame,
    sample_rows: int = 32_768,
    branching: int = 16,
    leaf_rows: int = 192,
    tree_bytes: int = 2**27,
) -> VectorIndex:
    """Index rows (``vec_id``, ``embedding``) in a k-means tree, fitting each subtree on about ``sample_rows`` rows.

    Leaves hold about ``leaf_rows`` rows, or more if their vectors are identical or the tree would exceed ``tree_bytes``.

    A row is skipped if its id is null, or if its vector is null, zero, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the vector that sorts first. Other columns are dropped. Vectors of mixed dimensions
    raise ``ParameterError``; ``find_neighbours`` builds one index per dimension.
    """
    dimension_counts = _count_by_dimension(vectors)
    if len(dimension_counts) > 1:
        raise ParameterError(
            f"Expected vectors of one length, got {sorted(dimension_counts)}"
        )
    total_rows = sum(dimension_counts.values())
    valid_vectors = _clean_vectors(vectors)
    max_nodes = max(tree_bytes // (8 * (max(dimension_counts, default=0) + 2)), 1)
    # Allowing for unbalanced clusters and internal nodes, the tree needs about three nodes per leaf_rows rows.
    leaf_rows = max(leaf_rows, math.ceil(3 * total_rows / max_nodes))
    index = _assign_to_leaves(
        valid_vectors,
        _fit_tree_on_sample(
            _collect_sample(valid_vectors, sample_rows),
            total_rows,
            branching,
            leaf_rows,
        ),
    )
    first_new_node = 0
    for _ in range(_GROWING_ROUNDS):
        oversized_leaves = first_new_node + np.flatnonzero(
            np.diff(index.leaf_bounds)[first_new_node:] > _OVERGROWTH * leaf_rows
        )
        if not len(oversized_leaves):
            break
        first_new_node = len(index.tree.centroids)
        sample = index.rows_in(oversized_leaves).filter(
            deterministic_uniform("vec_id", "leaf") * col("size") <= sample_rows
        )
        if subtrees := _fit_subtrees(
            sample, branching, leaf_rows, max_nodes - first_new_node
        ):
            index = _assign_to_leaves(index.rows, index.tree.grafted(subtrees))
    return index


def _fit_tree_on_sample(
    sample: pa.Table, rows: int, branching: int, leaf_rows: int
) -> Tree:
    leaf_size = max(leaf_rows * len(sample) / max(rows, 1), _LEAST_SAMPLE_PER_LEAF)
    return fit_tree(to_scaled_matrix(sample["embedding"]), branching, leaf_size)


def _fit_subtrees(
    sample: DataFrame, branching: int, leaf_rows: int, max_new_nodes: int
) -> dict[int, Tree]:
    """Fit a subtree for each sampled leaf that can be split. Return none if together they exceed ``max_new_nodes``."""

    def fit_subtree(rows: pa.Table) -> pa.Table:
        tree = _fit_tree_on_sample(
            rows.sort_by("vec_id"), rows["size"][0].as_py(), branching, leaf_rows
        )
        return pa.table(
            {"leaf": rows["leaf"][:1]}
            | {name: [array.ravel()] for name, array in tree._asdict().items()}
        )

    new_nodes = size("first_child") - 1
    fitted = pin(
        sample.groupBy("leaf")
        .applyInArrow(fit_subtree, _SUBTREES)
        .filter(new_nodes > 0)
    )
    if (fitted.agg(F.sum(new_nodes)).first()[0] or 0) > max_new_nodes:
        return {}
    subtrees = {}
    for leaf, *fields in zip(*fitted.toArrow().sort_by("leaf").columns, strict=True):
        centroids, first_child, end_child = (
            field.values.to_numpy() for field in fields
        )
        subtrees[leaf.as_py()] = Tree(
            centroids.reshape(len(first_child), -1), first_child, end_child
        )
    return subtrees


def _assign_to_leaves(vectors: DataFrame, tree: Tree) -> VectorIndex:
    broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tuple(tree))

    @arrow_udf("int")
    def find_leaf(batch: pa.Array) -> pa.Array:
        return pa.array(Tree(*broadcast_tree.value).leaves_of(to_scaled_matrix(batch)))

    rows = pin(vectors.withColumn("leaf", find_leaf("embedding")))
    counts = rows.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.centroids), np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(tree, rows, sizes_to_offsets(sizes))


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    recall: float = 0.95,
    sample_queries: int = 256,
) -> Calibration:
    """Find the fewest leaf visits that reach the target ``recall`` on a sample of at most ``sample_queries`` queries."""
    if not 0 < recall <= 1 or count < 1:
        raise ParameterError(
            f"Expected a recall in (0, 1] and at least one neighbour, got {recall} and {count}"
        )
    queries = _clean_vectors(_filter_by_dimension(queries, index.dimensions))
    sample = _collect_sample(queries, sample_queries).rename_columns(
        ["query_id", "embedding"]
    )
    if not len(sample):
        return Calibration(1, 1.0)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                yield from find_nearest_pairs(
                    sample, pa.table(batch.slice(start, _ROWS_AT_ONCE)), count
                ).to_batches()

    ground_truth = _rank_pairs(
        index.rows.mapInArrow(brute_force_search, PAIR_SCHEMA), count
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    required_visits = []
    for query_id, query in zip(
        sample["query_id"].to_numpy(),
        to_scaled_matrix(sample["embedding"]),
        strict=True,
    ):
        required_visits += _leaf_visit_ranks(
            leaves[query_ids == query_id].tolist(), index.tree.best_bins(query)
        )
    if not required_visits:
        return Calibration(1, 1.0)
    recall_by_visits = np.cumsum(np.bincount(required_visits)) / len(required_visits)
    visits = int(np.argmax(recall_by_visits >= recall))
    return Calibration(visits, float(recall_by_visits[visits]))


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    visits: int,
    shard_rows: int = _ROWS_AT_ONCE,
    block_queries: int = 2_048,
) -> DataFrame:
    """Return each query's ``count`` nearest rows within ``visits`` leaves as query_id, rank, vec_id and score.

    ``queries`` has the same schema and validation rules as indexed rows. A query never matches the row with its own id
    or a row of another dimension, and visits extra leaves if it has not yet seen enough rows. The score is the exact
    cosine similarity in double precision, with ties broken by the smaller id. A task holds about ``shard_rows`` rows
    and ``block_queries`` queries, so only shards with more queries are replicated, and shards with none are skipped.
    """
    queries = _clean_vectors(_filter_by_dimension(queries, index.dimensions))
    broadcast_index = queries.sparkSession.sparkContext.broadcast(
        (tuple(index.tree), index.leaf_bounds)
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(*broadcast_index.value[0])
        bounds = broadcast_index.value[1]
        for batch in batches:
            for query_id, query in zip(
                batch["vec_id"], to_scaled_matrix(batch["embedding"]), strict=True
            ):
                shards = _leaves_by_shard(
                    tree.best_bins(query), bounds, visits, count + 1, shard_rows
                )
                yield pa.record_batch(
                    {
                        "query_id": pa.repeat(query_id, len(shards)),
                        "embedding": [query] * len(shards),
                        "shard": list(shards),
                        "leaves": pa.array(shards.values(), pa.list_(pa.int32())),
                    }
                )

    routed = pin(queries.mapInArrow(route_queries, _VISITS))
    block_counts = broadcast_if_small(
        routed.groupBy("shard").agg(ceil(F.count("*") / block_queries).alias("blocks"))
    )
    routed = routed.join(block_counts, "shard").withColumn(
        "block", pmod(F.hash("query_id"), "blocks")
    )
    row_offset = col("start") + pmod(xxhash64("vec_id", "leaf"), "size")
    rows = index.rows_in(np.flatnonzero(np.diff(index.leaf_bounds)))
    rows = rows.select(
        *index.rows.columns, floor(row_offset / shard_rows).alias("shard")
    )
    rows = rows.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    cogrouped = routed.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block"))
    pairs = cogrouped.applyInArrow(
        lambda visitors, shard: _search_shard(visitors, shard, count), PAIR_SCHEMA
    )
    return _rank_pairs(pairs, count).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    return dict(
        vectors.filter(_is_valid_vector()).groupBy(size("embedding")).count().collect()
    )


def _filter_by_dimension(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.filter(size("embedding") == length)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(_is_valid_vector())
    return valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _collect_sample(vectors: DataFrame, max_rows: int) -> pa.Table:
    return (
        vectors.join(sample_keys(vectors, "vec_id", max_rows), "vec_id", "left_semi")
        .toArrow()
        .sort_by("vec_id")
    )


def _rank_pairs(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_key(pairs, ["query_id"], [desc("score"), "vec_id"], count)


def _leaf_visit_ranks(wanted: list[int], leaves: Iterator[int]) -> list[int]:
    """Return the 1-based visit rank of each leaf in ``wanted``, stopping the traversal once all are found."""
    leaf_ranks = ((leaf, rank) for rank, leaf in enumerate(leaves, 1) if leaf in wanted)
    return list(map(dict(islice(leaf_ranks, len(set(wanted)))).get, wanted))


def _leaves_by_shard(
    leaves: Iterator[int],
    bounds: np.ndarray,
    visits: int,
    min_rows: int,
    shard_rows: int,
) -> dict[int, list[int]]:
    shards: dict[int, list[int]] = {}
    rows_seen = 0
    for rank, leaf in enumerate(leaves, 1):
        start, end = bounds[leaf : leaf + 2].tolist()
        if start < end:
            for shard in range(start // shard_rows, (end - 1) // shard_rows + 1):
                shards.setdefault(shard, []).append(leaf)
        rows_seen += end - start
        if rank >= visits and rows_seen >= min_rows:
            break
    return shards


def _search_shard(visitors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    leaves_per_query = visitors["leaves"].combine_chunks()
    query_leaves = leaves_per_query.flatten().to_numpy()
    query_indices = pc.list_parent_indices(leaves_per_query).to_numpy()
    queries = visitors.select(["query_id", "embedding"])
    row_leaves = rows["leaf"].to_numpy()
    pairs_per_leaf = [
        find_nearest_pairs(
            queries.take(query_indices[query_leaves == leaf]),
            rows.filter(row_leaves == leaf),
            count,
        )
        for leaf in np.intersect1d(query_leaves, row_leaves)
    ]
    return top_k_pairs(pa.concat_tables([EMPTY_PAIRS, *pairs_per_leaf]), count)
