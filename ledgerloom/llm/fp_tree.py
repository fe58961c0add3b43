"""FP-tree index over one shard of documents (after Han, Pei and Yin, 2000), with branch-and-bound top-k search.

Terms are numbered by descending document frequency, and each document is inserted as the path of its terms in that
order, so documents with the same frequent terms share a path prefix. Only the branching nodes of the trie are stored.
Each branch records the maximum frequency of every term in its subtree and the minimum length norm. Scores increase
with term frequency and decrease with the norm, so these give an upper bound on the scores in the branch. The bound is
exact for a branch with a single document.
"""

import heapq
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.words import sizes_to_offsets, run_start_mask

# Number of branches whose upper bounds are computed at once. A node with more branches groups them, and a subtree
# with at most this many documents is not split further.
MAX_FAN_OUT = 16

_DOCUMENT_LEAF = -1
_INT64 = np.iinfo(np.int64)

# Maps term frequencies and length norms to the score contribution per unit of term weight.
GainFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TermVectors(NamedTuple):
    """Non-empty sparse rows in CSR format. Row ``i`` holds the entries from ``bounds[i]`` up to ``bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class TreeNode(NamedTuple):
    """A branching node: the sorted ``terms`` of its subtree, and each branch's bounds and child node, if any."""

    terms: np.ndarray
    highest_frequencies: np.ndarray
    lowest_norms: np.ndarray
    lowest_ids: np.ndarray
    children: list[int]


class TopKDocuments:
    """Running top-k documents for each query. Scores must be positive, and the lower id wins ties."""

    def __init__(self, num_queries: int, k: int) -> None:
        self._count = k
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(num_queries)]
        self._last_scores = np.zeros(num_queries, np.int64)
        self._last_ids = np.full(num_queries, _INT64.min)

    def admits(
        self, query_indices: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the scores and document ids that would enter the top k of the given queries."""
        thresholds = self._last_scores[query_indices]
        return (scores > thresholds) | (
            (scores == thresholds) & (doc_ids < self._last_ids[query_indices])
        )

    def offer(self, query_indices: np.ndarray, scores: np.ndarray, doc_id: int) -> None:
        """Push a document onto the top-k heap of each query, given its positive score for each."""
        for query, score in zip(query_indices.tolist(), scores.tolist(), strict=True):
            heap = self._heaps[query]
            (heapq.heappush if len(heap) < self._count else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self._count:
                self._last_scores[query], self._last_ids[query] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def entries(self) -> np.ndarray:
        """Return the results as rows of (query index, document id, score)."""
        rows = [
            (query, -neg_id, score)
            for query, heap in enumerate(self._heaps)
            for score, neg_id in heap
        ]
        return np.array(rows, np.int64).reshape(-1, 3)


def build_tree(
    documents: TermVectors, norms: np.ndarray, doc_ids: np.ndarray
) -> list[TreeNode]:
    """Build the tree from documents with sorted terms. The root comes first, and parents precede their children."""
    paths, frequencies = (
        np.split(array, documents.bounds[1:-1])
        for array in (documents.terms, documents.values)
    )
    order = pc.sort_indices(
        pa.array([path.astype(">u4").tobytes() for path in paths])
    ).to_pylist()
    prefix_lengths = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(order)
        ]
    )

    spans, node_branches = [(0, len(order))], []
    for start, end in spans:
        node_branches.append([])
        for low, high in pairwise(
            [start, *_find_split_points(prefix_lengths, start, end), end]
        ):
            node_branches[-1].append(
                (order[low], len(spans) if high - low > 1 else _DOCUMENT_LEAF)
            )
            if high - low > 1:
                spans.append((low, high))

    nodes: dict[int, TreeNode] = {}
    for node_id, branches in reversed(list(enumerate(node_branches))):
        branch_bounds = [
            (
                (paths[row], frequencies[row], norms[row], doc_ids[row])
                if child == _DOCUMENT_LEAF
                else _node_bounds(nodes[child])
            )
            for row, child in branches
        ]
        nodes[node_id] = _build_node(branch_bounds, [child for _, child in branches])
    return [nodes[node_id] for node_id in range(len(nodes))]


def search_tree(
    tree: list[TreeNode],
    queries: TermVectors,
    query_indices: np.ndarray,
    gain: GainFunction,
    top_k: TopKDocuments,
) -> None:
    """Run a depth-first search for each query in ``query_indices`` and update ``top_k`` in place.

    The values of ``queries`` are term weights. Each query prunes the branches whose upper bound cannot enter its own
    top k. Queries that visit the same node are batched, so their bounds are computed in one vectorized operation.
    """
    stack = [(0, query_indices, np.full(len(query_indices), _INT64.max), _INT64.min)]
    while stack:
        node_id, active, upper_bounds, min_doc_id = stack.pop()
        # The top-k thresholds may have risen since this branch was pushed.
        active = active[top_k.admits(active, upper_bounds, min_doc_id)]
        if not len(active):
            continue
        node = tree[node_id]
        upper_bounds = _bounds(node, queries, active, gain)
        is_candidate = top_k.admits(active[:, None], upper_bounds, node.lowest_ids)
        push_order = np.lexsort((~node.lowest_ids, upper_bounds.max(axis=0)))
        for branch in push_order[is_candidate.any(axis=0)[push_order]]:
            entry = (
                active[is_candidate[:, branch]],
                upper_bounds[is_candidate[:, branch], branch],
                int(node.lowest_ids[branch]),
            )
            if node.children[branch] == _DOCUMENT_LEAF:
                top_k.offer(*entry)
            else:
                stack.append((node.children[branch], *entry))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = left[:length] != right[:length]
    return mismatches.argmax() if mismatches.any() else length


def _find_split_points(prefix_lengths: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the indices at which the sorted paths in ``[start, end)`` diverge after their common prefix."""
    if end - start <= MAX_FAN_OUT:
        return np.arange(start + 1, end)
    span_prefix_lengths = prefix_lengths[start : end - 1]
    split_points = (
        start + 1 + np.flatnonzero(span_prefix_lengths == span_prefix_lengths.min())
    )
    stride = len(split_points) // MAX_FAN_OUT + 1
    return split_points[stride - 1 :: stride]


def _node_bounds(node: TreeNode) -> tuple:
    return (
        node.terms,
        node.highest_frequencies.max(axis=0),
        node.lowest_norms.min(),
        node.lowest_ids.min(),
    )


def _build_node(branch_bounds: list[tuple], children: list[int]) -> TreeNode:
    terms, frequencies, norms, doc_ids = zip(*branch_bounds, strict=True)
    subtree_terms = np.sort(np.concatenate(terms))
    subtree_terms = subtree_terms[run_start_mask(subtree_terms)]
    max_frequencies = np.zeros((len(branch_bounds), len(subtree_terms)), np.int32)
    for row, branch_terms, branch_frequencies in zip(
        max_frequencies, terms, frequencies, strict=True
    ):
        row[np.searchsorted(subtree_terms, branch_terms)] = branch_frequencies
    return TreeNode(
        subtree_terms, max_frequencies, np.array(norms), np.array(doc_ids), children
    )


def _bounds(
    node: TreeNode, queries: TermVectors, query_indices: np.ndarray, gain: GainFunction
) -> np.ndarray:
    """Compute the score upper bound for each selected query in each branch of the node."""
    starts = queries.bounds[query_indices]
    sizes = queries.bounds[query_indices + 1] - starts
    offsets = sizes_to_offsets(sizes)
    entry_indices = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    terms = queries.terms[entry_indices]
    columns = np.minimum(np.searchsorted(node.terms, terms), len(node.terms) - 1)
    weights = np.where(node.terms[columns] == terms, queries.values[entry_indices], 0)
    gains = gain(
        node.highest_frequencies.take(columns, axis=1), node.lowest_norms[:, None]
    )
    return np.add.reduceat(gains * weights, offsets[:-1], axis=1).T
