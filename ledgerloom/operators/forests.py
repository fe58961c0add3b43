"""Executor-side edge contraction for the connected components algorithm."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_IN_MEMORY_EDGES = 2_000_000


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract sorted (node, parent) edges to one edge from each node to the minimum node of its local component.

    Large partitions are processed in chunks of bounded size, which contracts fewer edges but preserves connectivity.
    Chunks are split at a node boundary where possible, so that all parents of a node are processed together.
    """
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(map(len, buffered_batches)) >= MAX_IN_MEMORY_EDGES:
            edges = pa.concat_batches(buffered_batches)
            nodes = edges["node"].to_numpy()
            split_index = len(nodes) - np.argmax(nodes[::-1] != nodes[-1])
            yield _build_star_forest(edges[:split_index])
            buffered_batches = [edges[split_index:]]
    if buffered_batches:
        yield _build_star_forest(pa.concat_batches(buffered_batches))


def _build_star_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        left, right = root[left], root[right]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )
