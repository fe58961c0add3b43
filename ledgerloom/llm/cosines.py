"""Exact nearest-neighbour search by cosine similarity between two bounded sets of vectors, within a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIR_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"
EMPTY_PAIRS = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "leaf": "int32", "score": "float64"}
).empty_table()

# Well above the floating-point error of a cosine similarity computed by matrix multiplication.
_SCORE_TOLERANCE = 1e-9


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each row by a power of two so squares cannot overflow.

    Scaling by a power of two leaves cosine similarities bit-for-bit identical.
    """
    if not len(vectors):
        return np.empty((0, 0))
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def find_nearest_pairs(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest rows for each query in ``PAIR_SCHEMA``, excluding the row with the query's own id.

    Candidates are selected by matrix multiplication. Its rounding error depends on a row's position, so candidates
    are then rescored one dimension at a time, which guarantees that identical vectors tie exactly.
    """
    left = to_scaled_matrix(queries["embedding"])
    right = to_scaled_matrix(rows["embedding"])
    left_norms, right_norms = (
        np.sqrt((matrix * matrix).sum(axis=1)) for matrix in (left, right)
    )
    approx_scores = (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    approx_scores[
        queries["query_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()
    ] = -np.inf
    kth = max(len(rows) - k, 0)
    thresholds = np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth], -1.0)
    query_idx, row_idx = np.nonzero(
        approx_scores >= thresholds[:, None] - _SCORE_TOLERANCE
    )
    dot_products = np.zeros(len(query_idx))
    for left_component, right_component in zip(left.T, right.T, strict=True):
        dot_products += left_component[query_idx] * right_component[row_idx]
    scores = dot_products / (left_norms[query_idx] * right_norms[row_idx])
    columns = [
        queries["query_id"].take(query_idx),
        rows["vec_id"].take(row_idx),
        rows["leaf"].take(row_idx),
        scores,
    ]
    return top_k_pairs(pa.table(columns, schema=EMPTY_PAIRS.schema), k)


def top_k_pairs(pairs: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` highest-scoring pairs for each query, breaking ties by ascending ``vec_id``."""
    pairs = pairs.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = pairs["query_id"].to_numpy()
    return pairs.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )
