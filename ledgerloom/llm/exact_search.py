"""Exact top-k inner product search over integer vectors.

The rows are not shuffled; each task searches its own partition, called a *shard*. Queries are broadcast in
size-bounded blocks. A task multiplies a tile of queries by a tile of its shard, selects each query's best scores
without sorting the tile, and maintains one top-k list per query. The per-task lists are then merged by tree reduction.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, size, transform, when

from ledgerloom.llm.scratch import Save, scratch_tables
from ledgerloom.llm.top_lists import merge_top_k_lists, iter_query_blocks
from ledgerloom.operators.joins import union_all
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import pin

_INTEGER_VECTOR_TYPES = {
    f"array<{dtype}>" for dtype in ("tinyint", "smallint", "int", "bigint")
}
_MAX_SCORE = 2**63 - 1
_EMPTY_SLOT_SCORE = -(2**63)


class _Tile(NamedTuple):
    """Ids in ascending order, their equal-length vectors as matrix rows, and the maximum absolute component value."""

    ids: np.ndarray
    vectors: np.ndarray
    largest: int


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Replace each component x of ``embedding`` with floor(scale * x), or with null if x is not a finite number."""
    quantized = transform(
        "embedding",
        lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale)),
    )
    return vectors.withColumn("embedding", quantized)


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    block_bytes: int = 32 * 2**20,
    tile: tuple[int, int] = (256, 4_096),
) -> DataFrame:
    """Return the ``k`` rows with the highest inner product for each query, as query_id, rank, vec_id and score.

    Both inputs need a ``vec_id`` and an integer ``embedding``; other columns are dropped. A query never matches a row
    with its own id, and ties are broken by ascending id. ``tile`` is the number of queries and rows multiplied at once.

    Rows and queries with a null id, vector or component are skipped. Shorter vectors are treated as zero-padded.
    Duplicate rows are returned once per occurrence; queries that share an id are deduplicated to the smallest vector.
    Scores are exact, but clamped to the 64-bit range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ParameterError(f"count must be at least 1, got {k}")
    rows, queries = _filter_valid_vectors(rows), _filter_valid_vectors(queries)
    with scratch_tables(rows.sparkSession) as save:
        distinct_queries = save(
            queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        )
        bytes_per_query = 8 * size("embedding").cast("bigint") + 16 * (k + 1)
        blocks = iter_query_blocks(
            distinct_queries, "vec_id", bytes_per_query, block_bytes
        )
        return pin(
            union_all(_search_block(rows, block, k, tile, save) for block in blocks)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    if (dtype := dict(vectors.dtypes)["embedding"]) not in _INTEGER_VECTOR_TYPES:
        raise ParameterError(
            f"Expected vectors of integers, got {dtype}; quantize them first"
        )
    valid = vectors.filter(
        col("vec_id").isNotNull() & forall("embedding", lambda x: x.isNotNull())
    )
    return valid.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<bigint>")
    )


def _search_block(
    rows: DataFrame, block: pa.Table, k: int, tile: tuple[int, int], save: Save
) -> DataFrame:
    broadcast = rows.sparkSession.sparkContext.broadcast(block)
    shard_results = rows.mapInArrow(
        lambda shard: _search_shard(shard, broadcast.value, k, *tile),
        "query_id bigint, vec_id bigint, score bigint",
    )
    merged = merge_top_k_lists(shard_results, "query_id", "vec_id", k, save)
    broadcast.destroy()
    return merged


def _search_shard(
    shard: Iterator[pa.RecordBatch],
    block: pa.Table,
    k: int,
    queries_per_tile: int,
    rows_per_tile: int,
) -> Iterator[pa.RecordBatch]:
    accumulators = [
        _TopKAccumulator(queries, k) for queries in _iter_tiles(block, queries_per_tile)
    ]
    for batch in shard:
        for rows in _iter_tiles(pa.table(batch), rows_per_tile):
            for accumulator in accumulators:
                accumulator.offer(rows)
    return (accumulator.entries() for accumulator in accumulators)


def _iter_tiles(vectors: pa.Table, tile_size: int) -> Iterator[_Tile]:
    lengths = pc.list_value_length(vectors["embedding"]).to_numpy()
    for length in np.unique(lengths):
        same_length = vectors.filter(lengths == length).sort_by("vec_id")
        for batch in same_length.combine_chunks().to_batches(tile_size):
            matrix = batch["embedding"].flatten().to_numpy().reshape(len(batch), length)
            yield _Tile(
                batch["vec_id"].to_numpy(),
                matrix,
                max(int(matrix.max(initial=0)), -int(matrix.min(initial=0))),
            )


class _TopKAccumulator:
    """Running top-k rows for each query in a tile, sorted by descending score."""

    def __init__(self, queries: _Tile, k: int) -> None:
        self._queries, self._count = queries, k
        self._scores = np.full((len(queries.ids), k), _EMPTY_SLOT_SCORE)
        self._ids = np.zeros_like(self._scores)

    def offer(self, rows: _Tile) -> None:
        scores = _inner_products(self._queries, rows)
        scores[self._queries.ids[:, None] == rows.ids] = _EMPTY_SLOT_SCORE
        to_update = np.flatnonzero(scores.max(axis=1) >= self._scores[:, -1])
        candidates = _top_k_indices(scores[to_update], min(self._count, len(rows.ids)))
        scores = np.hstack(
            [self._scores[to_update], scores[to_update[:, None], candidates]]
        )
        ids = np.hstack([self._ids[to_update], rows.ids[candidates]])
        top_k = np.lexsort((ids, ~scores))[:, : self._count]
        self._scores[to_update], self._ids[to_update] = (
            np.take_along_axis(arr, top_k, 1) for arr in (scores, ids)
        )

    def entries(self) -> pa.RecordBatch:
        filled = np.nonzero(self._scores != _EMPTY_SLOT_SCORE)
        return pa.record_batch(
            {
                "query_id": self._queries.ids[filled[0]],
                "vec_id": self._ids[filled],
                "score": self._scores[filled],
            }
        )


def _inner_products(queries: _Tile, rows: _Tile) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 if no sum can exceed 2**53 and Python ints if not."""
    dim = min(queries.vectors.shape[1], rows.vectors.shape[1])
    left = queries.vectors[:, :dim]
    right = rows.vectors[:, :dim].T
    if queries.largest * rows.largest * dim <= 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object))
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, unranked. Ties at the cutoff favour low indices."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining))
    )[1].reshape(-1, k)
